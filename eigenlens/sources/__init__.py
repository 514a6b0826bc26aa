"""Readers for image stores, run outputs and Parquet tables, all with fixed schemas."""
