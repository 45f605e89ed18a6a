"""Operators that clean, score and pack text for language-model training.

Every operator takes and returns Spark DataFrames. ``jobs`` applies each of
them to the ``documents`` table of a folder.
"""
