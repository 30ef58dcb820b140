"""Test the plans and the corpus pipeline against the supplied tables."""

import hashlib
import math
import os
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from foldspar.llm import plans, sql
from tests.llm.texts import EDGE_CASE_TEXTS, sorted_rows, table, with_clashing_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def in_fold(ids, fold, n_folds):
    return ids.map(lambda key: zlib.crc32(str(key).encode()) % n_folds == fold)


def assert_tokens_round_trip(actual, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], plans.TOKENIZER_NAME)
    )
    token_ids = [
        np.array([*encoding.ids, 1], "<u4")
        for encoding in tokenizer.encode_batch(list(texts), add_special_tokens=False)
    ]
    assert list(actual.ids_crc32) == list(map(zlib.crc32, token_ids))
    assert list(actual.start + actual.n_tokens) == list(
        np.cumsum([len(ids) for ids in token_ids])
    )


@pytest.mark.parametrize("n_copies", [0, 2], ids=["no rows", "odd rows"])
def test_stages_handle_edge_case_rows_and_empty_tables(spark, small_dir, n_copies):
    rows = [
        (-1 - i, text, None)
        for i, text in enumerate([*EDGE_CASE_TEXTS, "long " * 300_000])
    ]
    null_id_rows = [(None, "no id", "elsewhere")] * n_copies
    docs = with_clashing_columns(
        table(spark, rows * n_copies + null_id_rows, DOCUMENTS_SCHEMA)
    )
    deduped_rows = rows * bool(n_copies) + null_id_rows
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES,
        [rows * n_copies + null_id_rows, deduped_rows, deduped_rows],
    ):
        result_df = stage(spark, docs, small_dir)
        assert result_df.columns == docs.columns
        assert sorted_rows(row[:3] for row in result_df.collect()) == sorted_rows(
            expected
        )
        docs = result_df
    mixed_df = corpus_pipeline.mix_sources(spark, docs, small_dir)
    copy_counts = Counter(row[:3] for row in mixed_df.collect())
    assert (mixed_df.columns, set(copy_counts)) == (docs.columns, set(deduped_rows))
    assert all(
        deduped_rows.count(row) <= n_sampled <= 2 * deduped_rows.count(row)
        for row, n_sampled in copy_counts.items()
    )
    ordered_rows = sorted(
        copy_counts.elements(), key=lambda row: (row[0] is None, row[0])
    )
    token_index = (
        corpus_pipeline.write_tokens(spark, mixed_df, small_dir)
        .sort("start")
        .toPandas()
    )
    assert_tokens_round_trip(token_index, [text or "" for _, text, _ in ordered_rows])
