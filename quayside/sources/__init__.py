"""Readers that load DataFrames from databases, files, buckets and feed servers."""
