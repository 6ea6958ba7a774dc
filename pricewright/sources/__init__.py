"""Readers and writers: validated Parquet inputs, CSV outputs and tables that support upserts."""
