"""Ranked lexical search: a sharded inverted index, fixed-point BM25, and Block-Max MaxScore."""
