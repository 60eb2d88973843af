"""Preparation of text corpora for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame
with its own general interface. ``jobs`` applies them to the tables of a
corpus folder.
"""
