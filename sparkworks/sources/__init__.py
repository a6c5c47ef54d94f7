"""Loaders that turn tables and text files into typed DataFrames."""
