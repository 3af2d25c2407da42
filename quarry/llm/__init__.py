"""Preparation of language-model training data on Spark.

One module per job: quality classification, near-duplicate groups, repeated
passages, benchmark contamination, URL rules, tokenization, chat formatting,
web archives, sharding and nearest neighbours. ``queries`` applies each to a
folder of tables.
"""
