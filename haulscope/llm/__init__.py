"""Operators that turn a raw text corpus into training data for language models.

Each operator takes DataFrames and returns a DataFrame. :mod:`haulscope.llm.queries` applies them to
a directory of tables with production settings.
"""
