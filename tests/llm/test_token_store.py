import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from foldspar.llm import tokenizing
from foldspar.llm.token_store import TokenStore, write_token_store
from tests.llm.texts import EDGE_CASE_TEXTS, documents, sorted_rows, make_prose, table

WORD_TOKENIZER = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_TOKENIZER = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
KEYS_SCHEMA = "doc_id long, occurrence int"


@pytest.fixture(scope="module")
def encoders():
    return [
        tokenizing.Encoder(WORD_TOKENIZER.read_text(), by_word)
        for by_word in (True, False)
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.text() | st.text("aeΣ's1. \t\n\x1c\xa0\u0301\u2003"), min_size=1, max_size=4
    )
)
def test_by_word_encoding_matches_full_text_encoding(encoders, texts):
    by_word, full_text = (
        encoder.encode(pa.array([*texts, "a<|endoftext|> b"])) for encoder in encoders
    )
    np.testing.assert_equal(by_word, full_text)


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(st.text("adlsZé'1.,;:!?#*<| \u0301\u0338"), min_size=1, max_size=4)
)
def test_punctuation_splitting_preserves_token_ids(encoders, texts):
    assert encoders[0]._shortcuts
    np.testing.assert_equal(*[encoder.encode(pa.array(texts)) for encoder in encoders])


@pytest.mark.parametrize("added", ["e.g.", "zork"])
def test_fast_path_is_skipped_when_it_would_miss_added_tokens(added):
    tokenizer = Tokenizer.from_file(str(WORD_TOKENIZER))
    text = "a zork, e.g. this bezorked one."
    tokenizer.add_tokens([added])
    ids, _ = tokenizing.Encoder(tokenizer.to_str(), by_word=True).encode(
        pa.array([text])
    )
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_cache_eviction_preserves_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHED_WORDS", 10)
    for seed in range(5):
        np.testing.assert_equal(
            *[encoder.encode(pa.array([make_prose(seed, 100)])) for encoder in encoders]
        )


def test_by_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        tokenizing.Encoder(BYTE_TOKENIZER.read_text(), by_word=True)


@pytest.mark.parametrize(
    ("tokenizer_file", "by_word"), [(WORD_TOKENIZER, True), (BYTE_TOKENIZER, False)]
)
def test_tokens_round_trip_through_shards_and_index(
    spark, tmp_path, many_blocks, tokenizer_file, by_word
):
    texts = [*EDGE_CASE_TEXTS, *[make_prose(seed, seed % 40) for seed in range(700)]]
    rows = [(3 * i - 20, text) for i, text in enumerate(texts)]
    rows += [
        (5_000, make_prose(0, 400_000 if by_word else 9_000)),
        *[(5_001, "sent again")] * 3,
        (None, "no id"),
    ]
    docs = documents(spark, rows[::-1])
    write_token_store(
        docs,
        str(tmp_path),
        str(tokenizer_file),
        1,
        by_word=by_word,
        shard_tokens=50,
        bucket_keys=400,
    )
    store = TokenStore.open(spark, str(tmp_path))

    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for _, text in rows
    ]
    shards = [
        np.fromfile(tmp_path / shard.file, "<u2")
        for shard in sorted(store.shards(spark).collect())
    ]
    assert len(shards) > 3
    assert np.array_equal(np.concatenate(shards), np.concatenate(ids))
    assert (store.n_documents, store.n_tokens, store.n_buckets) == (
        len(rows),
        sum(map(len, ids)),
        2,
    )

    keys = [
        (key, [prev_key for prev_key, _ in rows[:i]].count(key))
        for i, (key, _) in enumerate(rows)
    ]
    missing_keys = [(5_001, 3), (None, 1), *[(3 * i, 0) for i in range(500)]]
    fetched = store.fetch(
        table(spark, keys + missing_keys, KEYS_SCHEMA), occurrence="occurrence"
    ).collect()
    actual = [
        (row.doc_id, row.occurrence, row.start, np.frombuffer(row.ids, "<u4").tolist())
        for row in fetched
    ]
    starts = np.cumsum([0, *map(len, ids)]).tolist()
    assert sorted_rows(actual) == sorted_rows(
        (*key, start, tokens) for key, start, tokens in zip(keys, starts, ids)
    )


def test_string_keys_orphan_files_and_existing_output(spark, tmp_path):
    docs = table(spark, [("b", "second"), ("a", "first")], "start string, text string")
    store = write_token_store(
        docs, str(tmp_path), str(WORD_TOKENIZER), 1, id_column="start"
    )
    (tmp_path / "shards" / "000000-lost-attempt.bin").write_bytes(b"half")
    assert store.locate(docs.selectExpr("start AS doc_id")).select(
        "doc_id", "start"
    ).sort("start").collect() == [
        ("a", 0),
        ("b", 2),
    ]
    with pytest.raises(FileExistsError):
        write_token_store(
            docs, str(tmp_path), str(WORD_TOKENIZER), 1, id_column="start"
        )


def test_empty_table(spark, tmp_path):
    store = write_token_store(
        documents(spark, []), str(tmp_path), str(WORD_TOKENIZER), 1
    )
    assert (
        store.n_tokens,
        store.fetch(table(spark, [(1, 0)], KEYS_SCHEMA)).collect(),
    ) == (0, [])
