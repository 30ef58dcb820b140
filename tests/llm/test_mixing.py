import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from foldspar.functions.columns import seeded_hash
from foldspar.llm import mixing
from foldspar.llm.frames import word_count
from foldspar.llm.mixing import (
    apply_mix_plan,
    named_weights,
    plan_mix,
    round_robin_weights,
    compute_source_targets,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    table,
    with_clashing_columns,
    tokenize_words,
)

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"


def reference_targets(sizes, weights, share, max_repeats):
    targets = {}
    while remaining_sources := [
        source for source in sizes if source not in targets and weights[source]
    ]:
        scale = (share * sum(sizes.values()) - sum(targets.values())) / sum(
            map(weights.get, remaining_sources)
        )
        capped_targets = {
            s: max_repeats * sizes[s]
            for s in remaining_sources
            if scale * weights[s] > max_repeats * sizes[s]
        }
        targets |= capped_targets or {
            source: scale * weights[source] for source in remaining_sources
        }
    return dict.fromkeys(sizes, 0) | targets


@pytest.mark.parametrize("share", [0.2, 1.5, 3.0])
def test_source_targets_match_iterative_redistribution(spark, many_blocks, share):
    rng = random.Random(1)
    sizes = {f"s{i}": int(1_000 ** rng.random()) - 1 for i in range(200)}
    weights = {source: rng.choice([0.0, 0.5, 1.0, 5.0]) for source in sizes}
    rows = zip(sizes, sizes.values(), weights.values())
    sources = table(spark, rows, "source string, source_size long, weight double")
    actual = dict(
        compute_source_targets(sources, share, 2).select("source", "target").collect()
    )
    assert actual == pytest.approx(reference_targets(sizes, weights, share, 2))


def test_sampled_source_sizes_are_within_one_document_of_target(spark, many_blocks):
    rng = random.Random(0)
    sources = ["Z", "a", "hot", "é", None]
    rows = [
        (
            doc_id,
            rng.choices(sources, [1, 2, 12, 4, 5])[0],
            "w " * int(300 ** rng.random()),
        )
        for doc_id in range(2_000)
    ]
    docs = table(spark, rows, DOCUMENTS_SCHEMA)

    def collect_plan(df, seed):
        return sorted(
            plan_mix(
                df, word_count("text"), round_robin_weights([5, 2, 1]), 1.5, 2, seed
            ).collect()
        )

    plan = collect_plan(docs, 0)
    sizes = {
        source: sum(
            len(tokenize_words(text))
            for _, doc_source, text in rows
            if doc_source == source
        )
        for source in sources
    }
    for source, target in reference_targets(
        sizes, dict(zip(sources, [5, 2, 1, 5, 2])), 1.5, 2
    ).items():
        source_rows, rate = [
            row for row in plan if row.source == source
        ], target / sizes[source]
        assert (source_rows[0].source_size, source_rows[0].target) == (
            sizes[source],
            pytest.approx(target),
        )
        assert {row.copies for row in source_rows} == {
            math.floor(rate),
            math.ceil(rate),
        }
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        assert abs(sum(row.copies * row.size for row in source_rows) - target) < max(
            row.size for row in source_rows
        )
    assert collect_plan(docs.repartition(7), 0) == plan != collect_plan(docs, 1)


def test_copy_counts_match_reference_systematic_sampling(spark, many_blocks):
    docs = table(
        spark,
        [(doc_id, "ab"[doc_id % 3 > 0], "w " * (doc_id % 7)) for doc_id in range(300)],
        DOCUMENTS_SCHEMA,
    )
    plan = plan_mix(
        docs, word_count("text"), named_weights({"a": 5, "b": 2}), 0.7, seed=3
    )
    rows = plan.withColumns(
        {"lot": seeded_hash("doc_id", 3), "draw": seeded_hash("source", 3)}
    ).collect()
    for source in "ab":
        source_rows = sorted(
            (row for row in rows if row.source == source),
            key=lambda row: (row.size, row.lot),
        )
        running_sum = Fraction(
            source_rows[0].draw % mixing._OFFSET_STEPS, mixing._OFFSET_STEPS
        )
        boundary = 1
        for row in source_rows:
            running_sum = running_sum + Fraction(row.target) / row.source_size
            first_boundary = boundary
            while boundary <= running_sum:
                boundary += 1
            assert row.copies == boundary - first_boundary


def test_edge_case_rows_are_emitted_unchanged(spark):
    rows = [
        (None, None, "no id"),
        (1, None, "sent twice"),
        (1, None, "sent twice"),
        (2, None, "long " * 200_000),
    ]
    rows += [(doc_id, None, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS, 3)]
    docs = with_clashing_columns(
        table(
            spark,
            [*rows, (1, "unwanted", "a b"), (20, "wordless", None)],
            DOCUMENTS_SCHEMA,
        )
    )
    plan = plan_mix(
        docs,
        word_count("text"),
        named_weights({None: 1, "wordless": 1}),
        total_share=9,
        max_repeats=2,
    )
    mixed_df = apply_mix_plan(docs, plan)
    assert mixed_df.columns == docs.columns
    assert Counter(sorted_rows(row[:3] for row in mixed_df.collect())) == Counter(
        rows * 2
    )


def test_empty_table(spark):
    docs = table(spark, [], DOCUMENTS_SCHEMA)
    assert (
        apply_mix_plan(
            docs, plan_mix(docs, word_count("text"), round_robin_weights([1]))
        ).collect()
        == []
    )
