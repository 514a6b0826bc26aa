"""Transformations from DataFrames to DataFrames or to small fitted models."""
