"""Operators that prepare web documents as training text for language models.

Each module holds one operator on DataFrames of documents; ``queries`` applies
them to whole tables. Nothing else in the library imports this subpackage.
"""
