"""Operators that prepare text, web pages and embeddings as training data.

Every operator takes and returns DataFrames; ``jobs`` applies each one to the
tables of a folder. Nothing outside this subpackage depends on it.
"""
