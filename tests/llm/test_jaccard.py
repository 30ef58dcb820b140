import random
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from foldspar.llm.components import connected_components
from foldspar.llm.jaccard import CHUNK_SHINGLES, jaccard_join
from foldspar.operators.joins import BROADCAST_LIMIT_SETTING
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_rows,
    make_prose,
    table,
    tokenize_words,
)


def shingles(text, width):
    words = tokenize_words(text)
    return frozenset(
        tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
    ) - {()}


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def make_near_duplicate_corpus():
    """Build a corpus with near-duplicate clusters around the threshold, texts spanning size bands, and shared boilerplate."""
    rng = random.Random(0)

    def apply_random_edits(text, n_edits):
        words = text.split()
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = rng.choice(["zip", "zap", ""])
        return " ".join(words)

    texts = [
        apply_random_edits(make_prose(1, 130), rng.randrange(6)) for _ in range(200)
    ]
    texts += [
        apply_random_edits(make_prose(size, size), rng.randrange(size // 25 + 2))
        for size in range(5, 400, 21)
        for _ in range(5)
    ]
    texts += [make_prose(2, size) for size in [*range(1, 40), *range(40, 300, 17)]]
    texts += [
        f"{make_prose(3, 60)} {make_prose(100 + size, size)}" for size in range(40)
    ]
    texts += [*EDGE_CASE_TEXTS * 2, make_prose(1, 130).upper().replace("É", "é")]
    rng.shuffle(texts)
    return list(enumerate(texts, -50))


@pytest.mark.parametrize(
    ("width", "threshold", "chunk_shingles", "broadcast_bytes"),
    [
        (4, "0.85", CHUNK_SHINGLES, "10000000"),
        (5, "0.8", 1_500, "0"),
        (2, "0.4", 4_000, "10000000"),
    ],
)
def test_links_and_components_match_all_pairs_comparison(
    spark, session_setting, width, threshold, chunk_shingles, broadcast_bytes
):
    session_setting(BROADCAST_LIMIT_SETTING, broadcast_bytes)
    rows = make_near_duplicate_corpus()
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    first_id_by_set = {
        shingle_set: doc_id
        for doc_id, shingle_set in reversed(shingle_sets.items())
        if shingle_set
    }
    representatives = {
        doc_id: first_id_by_set.get(shingle_set, doc_id)
        for doc_id, shingle_set in shingle_sets.items()
    }
    pairs = combinations(sorted(first_id_by_set.values()), 2)
    similarities = {
        (a, b): Fraction(
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in pairs
    }
    links = {
        pair: float(value)
        for pair, value in similarities.items()
        if value >= Fraction(threshold)
    }
    components = reference_connected_components(
        shingle_sets, [*links, *representatives.items()]
    )

    join = jaccard_join(
        documents(spark, rows), width, float(threshold), chunk_shingles=chunk_shingles
    )
    assert sorted(join.membership().collect()) == [
        (doc_id, len(shingle_sets[doc_id]), representatives[doc_id])
        for doc_id in shingle_sets
    ]
    assert sorted(join.links().collect()) == [
        (*pair, value) for pair, value in links.items()
    ]
    assert sorted(join.components().collect()) == [
        (doc_id, len(shingle_sets[doc_id]), components[doc_id])
        for doc_id in shingle_sets
    ]

    def count_links(representative):
        neighborhood = {representative}.union(
            *[pair for pair in links if representative in pair]
        )
        return sum(other in neighborhood for other in representatives.values()) - 1

    assert sorted(join.link_counts().collect()) == [
        (doc_id, count_links(representative))
        for doc_id, representative in representatives.items()
    ]


def test_handles_null_ids_duplicate_ids_and_long_texts(spark):
    long_text = " ".join(map(str, range(400_000)))
    rows = [
        (None, "a b"),
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (2, "c"),
        (3, "c"),
        (4, long_text),
        (5, long_text + " more"),
    ]
    expected = [
        (None, 1, None),
        *[(doc_id, 1, 1) for doc_id in (1, 1, 2, 2, 3)],
        (4, 399_996, 4),
        (5, 399_997, 4),
    ]
    join = jaccard_join(documents(spark, rows))
    assert sorted_rows(join.components().collect()) == sorted_rows(expected)
    expected_counts = [
        (None, 0),
        (1, 2),
        (1, 2),
        (2, 2),
        (2, 1),
        (3, 1),
        (4, 1),
        (5, 1),
    ]
    assert sorted_rows(join.link_counts().collect()) == sorted_rows(expected_counts)


def test_shared_boilerplate_produces_no_candidate_pairs(spark):
    rows = [
        (seed, f"{make_prose(-1, 60)} {make_prose(seed, 150)}")
        for seed in range(2, 300)
    ]
    assert jaccard_join(documents(spark, rows)).cells.isEmpty()


def test_empty_table(spark):
    join = jaccard_join(documents(spark, []))
    assert (
        join.components().collect()
        == join.links().collect()
        == join.link_counts().collect()
        == []
    )


def test_connected_components_on_long_chain_and_large_star(spark):
    chain = random.Random(0).sample(range(150), 150)
    edges = [
        *pairwise(chain),
        *[(900, leaf) for leaf in range(200, 600)],
        (7, 7),
        (800, 801),
        (801, 800),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        table(spark, [*edges, (None, 3)], "a long, b long")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
