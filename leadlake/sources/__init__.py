"""Readers: landing CSV folders, landed cell tables and Parquet layers."""
