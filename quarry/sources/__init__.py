"""Readers that turn delivered text lines into typed DataFrames, and writers
for the text layouts the jobs produce."""
