"""The array structures that tasks work with, against brute force."""

from fractions import Fraction
from itertools import accumulate, combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldspar.llm.batches import slice_text_batches
from foldspar.llm.fm_index import FmIndex, build_suffix_array
from foldspar.llm.parity_sketches import Tile, block_keys, plan_sketches
from foldspar.llm.perfect_hash import PerfectHash
from foldspar.llm.toxicity import find_maximal_segments
from foldspar.llm.words import shingle_sets, split_words
from tests.llm.texts import EDGE_CASE_TEXTS, tokenize_words

hypothesis_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)
short_texts = st.lists(st.text("aAbé \n\x00", max_size=30), min_size=1, max_size=6)


@hypothesis_settings
@given(short_texts)
def test_words_and_their_hashes(texts):
    texts = [
        *texts,
        *filter(None, EDGE_CASE_TEXTS),
        " ".join("x" * n + end for n in range(70) for end in "ab"),
    ]
    words = split_words(pa.array(["skipped", *texts])[1:])
    strings = [word.decode() for word in words.strings().to_pylist()]
    assert [strings[first:end] for first, end in pairwise(words.bounds)] == [
        tokenize_words(text) for text in texts
    ]
    assert (
        len(set(strings))
        == len(set(words.hashes()))
        == len(set(zip(strings, words.hashes())))
    )
    assert [stem.decode() for stem in words.stems(4).strings().to_pylist()] == [
        word[:4] for word in strings
    ]


@hypothesis_settings
@given(short_texts, st.integers(1, 5))
def test_shingle_hashes_overlap_as_the_shingles_do(texts, width):
    def shingles(words):
        return {
            tuple(words[at : at + width])
            for at in range(max(len(words) - width, 0) + 1)
        } - {()}

    pairs = list(
        zip(
            shingle_sets(pa.array(texts), width),
            [shingles(tokenize_words(text)) for text in texts],
        )
    )
    assert all(len(hashes) == len(plain) for hashes, plain in pairs)
    for (hashes, plain), (other_hashes, other_plain) in combinations(pairs, 2):
        assert len(np.intersect1d(hashes, other_hashes)) == len(plain & other_plain)


def test_slices_keep_every_row_whole():
    texts = ["a" * size for size in (0, 900, 5_000, 1, 0, 300, 300, 300)]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_text_batches(iter([pa.record_batch({"text": texts})]), 1_000)
    ]
    assert [text for some in slices for text in some] == texts
    assert all(len("".join(some[:-1])) < 1_000 for some in slices)


@hypothesis_settings
@given(
    st.integers(1, 300), st.sampled_from(["3/10", "4/5", "17/20", "1"]), st.floats(0, 1)
)
def test_sets_right_at_the_threshold_meet_in_a_band_and_pass_the_filter(
    n_shared, threshold, share
):
    threshold = Fraction(threshold)
    n_different = int(n_shared / threshold) - n_shared
    elements = np.random.default_rng(n_shared).integers(
        0, 2**64, n_shared + n_different, np.uint64
    )
    cut = round(share * n_different)
    sets = [np.sort(elements[: n_shared + cut]), np.sort(elements[cut:])]
    band = min(map(len, sets)).bit_length()
    sketches = [
        next(each for each in plan_sketches(len(own), threshold) if each.band == band)
        for own in sets
    ]
    first, second = block_keys(sets, sketches)[0].reshape(2, -1)
    assert (
        (first != second).sum() <= min(sketch.slack for sketch in sketches) < len(first)
    )
    assert list(Tile(sets, threshold).links(np.arange(2))) == [
        (0, 1, n_shared / len(elements))
    ]


def test_the_hamming_filter_rules_out_sets_that_share_half():
    elements = np.random.default_rng(0).integers(0, 2**64, 600, np.uint64)
    assert (
        Tile(
            [np.sort(elements[:400]), np.sort(elements[200:])], Fraction(4, 5)
        ).candidates(0, np.array([1]))
        == []
    )


@hypothesis_settings
@given(
    st.lists(st.integers(1, 5), max_size=60),
    st.integers(1, 4),
    st.lists(st.integers(1, 5), min_size=1, max_size=4),
)
def test_fm_index_locates_every_occurrence(stretch, n_repeats, phrase):
    symbols = [*stretch * n_repeats, 5, 0]
    assert build_suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda at: symbols[at:]
    )
    index = FmIndex.build(np.array(symbols))
    (first, _), (end, no_end) = index.search(
        np.array([*phrase, -1]), np.array([0, 1]), np.full(2, len(phrase))
    )
    expected = [
        at for at in range(len(symbols)) if symbols[at : at + len(phrase)] == phrase
    ]
    assert (sorted(index.locate(np.arange(first, end))), no_end) == (expected, 0)


@pytest.mark.parametrize("n_keys", [0, 1, 2, 65, 20_000])
def test_perfect_hash_is_minimal_and_small(n_keys):
    keys = np.stack([np.arange(n_keys), np.zeros(n_keys)], axis=1).astype(np.uint64)
    content = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(content).slots(keys)) == list(range(n_keys))
    assert 8 * len(content) < 3.6 * n_keys + 1_000


def test_perfect_hash_refuses_equal_keys():
    with pytest.raises(ValueError, match="not distinct"):
        PerfectHash.build(np.ones((2, 2), np.uint64))


@hypothesis_settings
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_equal_taking_the_best_and_recursing(scores):
    totals = [0, *accumulate(scores)]

    def best_within(first, end):
        spans = combinations(range(first, end + 1), 2)
        gain, _, start, stop = max(
            ((totals[b] - totals[a], a - b, a, b) for a, b in spans), default=(0,) * 4
        )
        return (
            [*best_within(first, start), (start, stop), *best_within(stop, end)]
            if gain > 0
            else []
        )

    rises = [at for at, score in enumerate(scores) if score > 0]
    found = find_maximal_segments(
        [totals[at] for at in rises], [totals[at + 1] for at in rises]
    )
    assert [(rises[first], rises[last] + 1) for first, last in found] == best_within(
        0, len(scores)
    )
