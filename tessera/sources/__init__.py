"""Readers and loaders: raw exports in, typed DataFrames plus quarantines out."""
