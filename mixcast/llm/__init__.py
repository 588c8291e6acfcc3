"""Operators for preparing language-model training text: scoring, cleaning, matching, encoding.

Every operator takes a DataFrame and returns a DataFrame. ``queries`` applies each of them to the
``documents``, ``pages`` and ``embeddings`` tables of a folder.
"""
