"""Operators that prepare text and vector corpora for language-model training.

Each module holds one operator with its own interface; ``queries`` applies them
to the standard corpus tables.  Nothing outside this package imports it.
"""
