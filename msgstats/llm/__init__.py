"""Operators for preparing language-model training data.

Each module is one operator: a function from DataFrames to a DataFrame. ``jobs``
applies them to a folder of tables. Nothing outside this package imports it.
"""
