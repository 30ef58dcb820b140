"""Operators that turn a text corpus into language-model training data.

This package depends on the rest of the library, but not vice versa. See ``README.md`` in this
directory for the operators; ``plans`` applies each of them to the standard input tables.
"""
