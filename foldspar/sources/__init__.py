"""Readers and writers for declared tables, CSV files, corpora, persisted stages and fitted state."""
