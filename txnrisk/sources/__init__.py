"""Inputs and outputs: Parquet tables, incoming CSV files, result tables and score files."""
