"""Column expressions shared by the feed parsers and operators."""
