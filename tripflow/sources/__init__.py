"""Readers: monthly trip files (CSV and Parquet), seeds, named tables, file listings and the paged feed."""
