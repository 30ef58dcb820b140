import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, xxhash64
from xxhash import xxh64_intdigest

from foldspar.llm import gray_tree, simhash
from foldspar.llm.gray_index import GrayIndex
from foldspar.llm.gray_tree import (
    HammingLimits,
    build_tree,
    find_near_pairs,
    find_spanning_edges,
)
from foldspar.llm.simhash import fingerprint_texts, cluster_by_simhash
from foldspar.operators.joins import BROADCAST_LIMIT_SETTING
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_rows,
    make_prose,
    table,
    tokenize_words,
)


def reference_fingerprint(text, width):
    words = tokenize_words(text)
    shingles = [
        words[start : start + width]
        for start in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def partition(nodes, edges):
    """Map each node to its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def reference_near_pairs(codes, distance):
    codes = np.array(codes, np.uint64)
    left_idx, right_idx = np.nonzero(
        np.bitwise_count(codes[:, None] ^ codes) <= distance
    )
    return zip(codes[left_idx].tolist(), codes[right_idx].tolist())


def reference_groups(rows, width, distance):
    fingerprints = [(key, reference_fingerprint(text, width)) for key, text in rows]
    codes = list({code for _, code in fingerprints})
    components = partition(codes, reference_near_pairs(codes, distance))
    return [
        (
            key,
            code,
            min(
                (
                    k
                    for k, fp in fingerprints
                    if fp in components[code] and k is not None
                ),
                default=None,
            ),
        )
        for key, code in fingerprints
    ]


def make_clustered_fingerprints(seed, n_centres, n_per_centre, flip_prob):
    """Generate distinct fingerprints around random centres, so many pairs fall near the distance threshold."""
    rng = np.random.default_rng(seed)
    flips = np.packbits(
        rng.random((n_centres, n_per_centre, 64)) < flip_prob, axis=2
    ).view(np.uint64)
    return np.unique(rng.integers(0, 2**64, (n_centres, 1, 1), np.uint64) ^ flips)


def collect_simhash_groups(docs, **options):
    return sorted_rows(
        (key, code % 2**64, root)
        for key, code, root in cluster_by_simhash(docs, **options).collect()
    )


@pytest.mark.parametrize("width", [1, 4])
def test_fingerprints_are_bitwise_majority_of_shingle_hashes(width, monkeypatch):
    monkeypatch.setattr(simhash, "_SHINGLES_AT_ONCE", 50)
    texts = [
        *(text or "" for text in EDGE_CASE_TEXTS),
        *(make_prose(n, n) for n in (2, 4, 5, 6, 700)),
        "a b " * 9,
        "",
    ]
    assert fingerprint_texts(pa.array(texts), width).tolist() == [
        reference_fingerprint(text, width) for text in texts
    ]
    assert fingerprint_texts(pa.array(["", " "]), width).tolist() == [0, 0]


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    result_df = cluster_by_simhash(documents(spark, [(1, " Two\t\tWörds ")]))
    assert (
        result_df.filter(col("fingerprint") == xxhash64(lit("two wörds"))).count() == 1
    )


def test_tree_nodes_store_exactly_the_shared_bits():
    codes = make_clustered_fingerprints(0, 2, 11, 0.05)
    for height, level in enumerate(build_tree(codes, 5)):
        for node, (mask, pattern) in enumerate(zip(*level)):
            leaves = codes[node << height : node + 1 << height]
            assert (pattern, mask ^ pattern) == (
                np.bitwise_and.reduce(leaves),
                np.bitwise_and.reduce(~leaves),
            )


def test_tree_search_finds_every_near_pair_between_blocks(monkeypatch):
    monkeypatch.setattr(gray_tree, "_PAIRS_AT_ONCE", 64)
    codes = make_clustered_fingerprints(1, 5, 100, 0.04)
    left, right = codes[::3], codes[1::7]
    actual = [
        pair
        for l_idx, r_idx in find_near_pairs(left, right, HammingLimits(4))
        for pair in zip(l_idx, r_idx)
    ]
    assert (
        sorted(actual)
        == list(zip(*np.nonzero(np.bitwise_count(left[:, None] ^ right) <= 4)))
        != []
    )


def test_dense_near_duplicate_cluster_yields_spanning_tree():
    ranks = np.arange(2048, dtype=np.uint64)
    assert (
        len(find_spanning_edges(ranks ^ (ranks >> 1), None, HammingLimits(4))[0])
        == 2047
    )


@pytest.mark.parametrize(
    ("distance", "n_orders", "block_codes"), [(4, 5, 7), (4, 1, 64), (7, 3, 1000)]
)
def test_index_components_match_brute_force(spark, distance, n_orders, block_codes):
    codes = make_clustered_fingerprints(distance, 30, 30, distance / 100)
    fingerprints = table(spark, zip(codes.view(np.int64).tolist()), "fingerprint long")
    edges = (
        GrayIndex.build(fingerprints, n_orders, block_codes).links(distance).collect()
    )
    expected = partition(codes.tolist(), reference_near_pairs(codes, distance))
    assert (
        partition(codes.tolist(), [(src % 2**64, dst % 2**64) for src, dst in edges])
        == expected
    )
    assert 30 < len(set(expected.values())) < len(codes) / 2


def test_blocks_are_gray_ordered_with_few_candidate_pairs(spark):
    fingerprints = spark.range(20_000).select(xxhash64("id").alias("fingerprint"))
    index = GrayIndex.build(fingerprints, 5, block_codes=100)
    blocks = index.blocks.filter("order = 0").sort("node").collect()
    ranks = np.concatenate(
        [np.sort(np.array(block.ranks).view(np.uint64)) for block in blocks]
    )
    assert (ranks[1:] > ranks[:-1]).all()
    assert set((ranks ^ (ranks >> 1)).view(np.int64)) == {
        code for (code,) in fingerprints.collect()
    }
    assert index.block_pairs(4).count() < 4 * index.blocks.count()


@pytest.mark.parametrize("limit", ["0", "1000000"])
def test_groups_match_reference_on_edge_cases(spark, session_setting, limit):
    session_setting(BROADCAST_LIMIT_SETTING, limit)
    words = make_prose(0, 700).split()
    windows = [" ".join(words[start : start + 400]) for start in range(0, 300, 3)]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *windows,
                make_prose(1, 60_000),
                make_prose(1, 60_000).upper(),
                *[make_prose(2, 9)] * 80,
            ],
            -3,
        )
    )
    rows += [
        rows[9],
        (None, windows[0]),
        (None, make_prose(3, 30)),
        (5, make_prose(4, 30)),
    ]
    actual = collect_simhash_groups(
        documents(spark, rows), shingle_words=4, block_codes=16
    )
    assert actual == sorted_rows(reference_groups(rows, 4, 4))


def test_empty_table_has_no_groups(spark):
    assert collect_simhash_groups(documents(spark, [])) == []
