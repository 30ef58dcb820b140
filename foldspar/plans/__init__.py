"""Prebuilt feature tables, reports and end-to-end jobs, with one package per prediction task.

Each plan is a function that takes a SparkSession and an input directory and returns a DataFrame. Plans that write
also accept an output directory, which defaults to a new one under the shared checkpoint directory. Each module
registers its plans in ``PLANS``, which exposes them as ``python -m foldspar`` commands. Where a result can be
specified exactly, the package's ``sql`` module provides a DuckDB reference query, and the tests compare the two.
"""
