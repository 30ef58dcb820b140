"""The benchmark items in this module are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldspar.llm.benchmark_blocks import BenchmarkBlock
from foldspar.llm.decontamination import find_contamination, index_corpus, remove_spans
from foldspar.sources.storage import save_table
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_rows,
    make_prose,
    table,
    with_clashing_columns,
    tokenize_words,
)

ITEMS_SCHEMA = "item_id long, text string"


def reference_tokenize(text):
    return tokenize_words(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def reference_search(text, items, width):
    words = reference_tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = reference_tokenize(item_text)
        size = min(width, len(item_words))
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + size]) in ngrams:
                hit_positions.update(range(i, i + size))
                item_ids.add("" if item_id is None else str(item_id))
    starts = sorted(i for i in hit_positions if i - 1 not in hit_positions)
    ends = sorted(i + 1 for i in hit_positions if i + 1 not in hit_positions)
    return len(words), len(hit_positions), list(zip(starts, ends)), sorted(item_ids)


@pytest.mark.parametrize(
    ("width", "shard_bytes", "block_bytes"), [(10, 1 << 21, 1 << 20), (3, 900, 700)]
)
def test_contamination_matches_brute_force_search(
    spark, tmp_path, width, shard_bytes, block_bytes
):
    rng = random.Random(0)
    items = [
        (9, make_prose(1, 30)),
        (10, make_prose(1, 14)),
        (10, "x"),
        (None, "日本語 😀😀"),
    ]
    items += [(3, None), (4, "?!"), (5, "a b " * 6)]
    excerpts = [
        " ".join(make_prose(1, 30).split()[i : i + size])
        for i in range(0, 20, 3)
        for size in (9, 10, 11)
    ]
    fragments = [
        *excerpts,
        excerpts[1].title().replace(" ", ",\n"),
        "A_b " * 7,
        "a b a b a",
    ]
    fragments += [make_prose(seed, 25) for seed in range(2, 30)]
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(4))) for _ in range(120)]
    rows = [
        *enumerate(
            [*texts, *EDGE_CASE_TEXTS, f"{make_prose(7, 60_000)} {excerpts[1]}"]
        ),
        (None, excerpts[2]),
        (1, texts[1]),
    ]
    index = save_table(
        index_corpus(documents(spark, rows), shard_bytes=shard_bytes),
        str(tmp_path / "index"),
    )
    benchmark = with_clashing_columns(table(spark, items * 2, ITEMS_SCHEMA))
    result = find_contamination(
        index, benchmark, width, block_bytes=block_bytes
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_hit, list(map(tuple, row.spans)), row.item_ids)
        for row in result
    ]
    assert sorted_rows(actual) == sorted_rows(
        (doc_id, *reference_search(text, items, width)) for doc_id, text in rows
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    items=st.lists(st.text("abc", max_size=30), min_size=1, max_size=5),
    width=st.integers(1, 11),
)
def test_every_window_is_listed_once_and_contains_its_core(items, width):
    block = BenchmarkBlock.of(
        pa.array(items), pa.array([" ".join(item) for item in items]), width
    )
    letters = b"".join(block.vocabulary.take(block.words).to_pylist()).decode()

    def decode_spans(spans):
        return [letters[start : start + length] for start, length in spans.tolist()]

    windows, pairs = block.windows_around(np.ones(len(block.cores), bool))
    expected = {
        (item[i : i + width], item_index)
        for item_index, item in enumerate(items)
        for i in range(max(len(item) - width + 1, bool(item)))
    }
    assert sorted(
        (decode_spans(windows)[window], item) for window, item in pairs.to_numpy()
    ) == sorted(expected)
    assert sorted(decode_spans(windows)) == sorted({window for window, _ in expected})
    for core_index, core in enumerate(decode_spans(block.cores)):
        assert all(
            core in window
            for window in decode_spans(
                block.windows_around(np.arange(len(block.cores)) == core_index)[0]
            )
        )


def test_does_not_shuffle_or_materialize_corpus_or_broadcast_benchmark(
    spark, tmp_path, monkeypatch
):
    docs = save_table(
        documents(spark, [(seed, make_prose(seed, 40)) for seed in range(30)]),
        str(tmp_path / "docs"),
    )
    benchmark = table(
        spark, [(seed, make_prose(seed, 40)) for seed in range(20, 60)], ITEMS_SCHEMA
    )
    monkeypatch.setattr(spark.sparkContext, "broadcast", None)
    result_df = find_contamination(index_corpus(docs), benchmark, block_bytes=2_000)
    assert sorted(
        (row.doc_id, row.item_ids) for row in result_df.collect() if row.n_hit
    ) == [(seed, [str(seed)]) for seed in range(20, 30)]
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "FileScan parquet" in plan and "Exchange" not in plan


def test_matches_do_not_cross_document_boundaries(spark):
    index = index_corpus(
        documents(spark, [(1, "one two"), (2, "three four")]).coalesce(1)
    )
    assert (
        find_contamination(index, table(spark, [(1, "two three")], ITEMS_SCHEMA))
        .filter("n_hit > 0")
        .isEmpty()
    )


def test_removes_only_contaminated_spans(spark):
    expected_by_text = {
        "Quiz: What is, é? Done. what IS é": "Quiz? Done",
        "what is it\n": "what is it\n",
        "": "",
        None: None,
    }
    docs = documents(spark, [(1, text) for text in expected_by_text] * 2)
    cleaned_df = remove_spans(
        docs,
        find_contamination(
            index_corpus(docs), table(spark, [(1, "what is é")], ITEMS_SCHEMA)
        ),
    )
    assert cleaned_df.columns == docs.columns
    assert sorted_rows(cleaned_df.select("text").collect()) == sorted_rows(
        zip([*expected_by_text.values()] * 2)
    )


def test_empty_tables(spark):
    assert (
        find_contamination(
            index_corpus(documents(spark, [])), table(spark, [(1, "a")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    for items in ([], [(1, "a")]):
        [row] = find_contamination(
            index_corpus(documents(spark, [(1, None)])),
            table(spark, items, ITEMS_SCHEMA),
        ).collect()
        assert (row.n_words, row.n_hit, row.spans, row.item_ids) == (0, 0, [], [])
