"""Operators that turn a raw text corpus into training data for language models.

Each module holds one operator and takes DataFrames and plain parameters;
``queries`` applies them to the corpus tables of a folder.
"""
