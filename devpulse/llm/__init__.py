"""Operators for preparing language-model training data.

Each module holds one operator: a function from DataFrames to DataFrames with
its own parameters. ``queries`` applies them to the tables of a data folder.
Nothing else in the library imports this package.
"""
