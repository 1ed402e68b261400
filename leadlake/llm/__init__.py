"""Operators for preparing language-model training data.

Each module holds one operator: its DataFrame functions, and a query over the
tables of a folder that applies it with production parameters.
"""
