"""The junk text and insults in this module are synthetic test data."""

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from foldspar.llm.byte_cnn import (
    FILTER_BYTES,
    ByteCnn,
    chunk_texts,
    fit_byte_cnn,
    train_byte_cnn,
)
from foldspar.llm.samples import sample_labelled_docs
from foldspar.llm.toxicity import ToxicityModel, fit_toxicity
from tests.llm.texts import EDGE_CASE_TEXTS, documents, sorted_rows, make_prose, table

LABELS_SCHEMA = "doc_id long, marked int"
INSULTS = ["grobnik", "zwatch", "flurgle", "vexpot"]
EDGE_CASE_ROWS = [
    (None, "no id"),
    (1, "twice"),
    (1, "twice"),
    *enumerate(EDGE_CASE_TEXTS, 2),
]


def make_junk_text(seed):
    words = make_prose(seed, 60).split()
    return [" | ".join(words), "!! ".join(words).upper()][seed % 8 == 0]


def make_toxic_text(seed, n_words=80, insults=INSULTS):
    rng = random.Random(seed)
    words = make_prose(seed, n_words).split()
    for i in rng.sample(range(n_words), 4):
        words[i] = rng.choice(insults)
    return " ".join(words)


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    rows = [(doc_id, "x" * doc_id) for doc_id in range(60)] + [
        (3, "xxx"),
        (None, "a"),
        (60, "y" * 900),
        (61, "z"),
    ]
    docs = documents(spark, rows)
    labels = table(
        spark,
        [(doc_id, 0) for doc_id in range(61)]
        + [(3, 1), (61, None), (61, 7), (None, 1)],
        LABELS_SCHEMA,
    )
    full_sample = (
        sample_labelled_docs(docs, labels, "marked", 100, 10**6)
        .select("text", "label")
        .collect()
    )
    assert sorted_rows(full_sample) == sorted_rows(
        [("x" * n, int(n == 3)) for n in range(60)] + [("y" * 900, 0)]
    )
    capped_sample = sorted(
        sample_labelled_docs(docs, labels, "marked", 40, 500).collect()
    )
    assert 450 < sum(len(row.text) for row in capped_sample) <= 500
    assert (
        sorted(
            sample_labelled_docs(
                docs.repartition(5), labels, "marked", 40, 500
            ).collect()
        )
        == capped_sample
    )


@pytest.mark.parametrize("length", [0, 7, 135, 136, 263, 264, 1_000])
def test_chunks_cover_every_convolution_window(length):
    text = bytes(np.random.default_rng(0).integers(33, 127, length).tolist())
    chunks, offsets = chunk_texts(pa.array(["before" * 40, text.decode(), "after"]))
    text_chunks = [
        chunk.tobytes().rstrip(b"\xff") for chunk in chunks[offsets[1] : offsets[2]]
    ]
    assert text_chunks and all(chunk in text for chunk in text_chunks)
    assert all(
        any(text[i : i + FILTER_BYTES] in chunk for chunk in text_chunks)
        for i in range(length)
    )


def test_cnn_scores_match_reference(spark):
    rng = np.random.default_rng(1)
    model = ByteCnn(
        *[rng.normal(0, 0.2, weights.shape) for weights in ByteCnn.untrained(rng)]
    )

    def compute_chunk_logit(chunk):
        windows = [model.embedding[list(chunk[i : i + 8])].ravel() for i in range(128)]
        max_pooled = np.array(
            [max(window @ kernel for window in windows) for kernel in model.filters]
        )
        hidden = (
            (max_pooled + model.filter_bias) @ model.hidden + model.hidden_bias
        ).clip(0)
        return hidden @ model.output + model.output_bias[0]

    def reference_score(text):
        data = (text or "").encode().ljust(135, b"\xff")
        starts = [*range(0, len(data) - 135, 128), len(data) - 135]
        return 1 / (
            1
            + math.exp(
                -np.mean(
                    [compute_chunk_logit(data[start : start + 135]) for start in starts]
                )
            )
        )

    rows = list(enumerate([*EDGE_CASE_TEXTS, make_prose(0, 150), make_junk_text(8)]))
    actual = model.score(documents(spark, rows)).sort("doc_id").collect()
    assert [row.score for row in actual] == pytest.approx(
        [reference_score(text) for _, text in rows]
    )


def test_training_peak_memory_is_bounded_for_long_text():
    texts = pa.array([make_prose(0, 1_000) * 600])
    tracemalloc.start()
    train_byte_cnn(texts, np.ones(1), n_steps=1, seed=0)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 15 * texts.nbytes


def test_gradient_matches_finite_differences(monkeypatch):
    monkeypatch.setattr("foldspar.llm.byte_cnn._CHUNKS_PER_GRADIENT", 3)
    rng = np.random.default_rng(0)
    labels = np.array([1, 0, 1])
    model = ByteCnn(
        *[rng.normal(0, 0.2, weights.shape) for weights in ByteCnn.untrained(rng)]
    )
    batch = chunk_texts(pa.array([make_prose(0, 70), make_junk_text(4), ""]))

    def compute_loss(name, delta):
        scores = model._replace(**{name: getattr(model, name) + delta}).probabilities(
            *batch
        )
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, grad in model.gradient(*batch, labels)._asdict().items():
        delta = rng.normal(0, 1e-7, grad.shape)
        assert (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2 == pytest.approx((grad * delta).sum(), rel=1e-4), name


def test_reloaded_cnn_detects_junk_and_scores_full_text(spark, tmp_path):
    docs = documents(
        spark,
        [
            (seed, make_prose(seed, 60) if seed % 4 else make_junk_text(seed))
            for seed in range(300)
        ],
    )
    labels = table(
        spark, [(seed, int(seed % 4 > 0)) for seed in range(200)], LABELS_SCHEMA
    )
    fit_byte_cnn(docs, labels, "marked", n_steps=120).save(
        spark, str(tmp_path / "network.json")
    )
    model = ByteCnn.load(spark, str(tmp_path / "network.json"))
    held_out = model.score(docs.filter("doc_id >= 200")).collect()
    assert [row.score > 0.5 for row in held_out] == [
        row.doc_id % 4 > 0 for row in held_out
    ]

    junk_with_clean_prefix = make_prose(1, 5_000) + make_junk_text(4) * 6_000
    actual = (
        model.score(documents(spark, [*EDGE_CASE_ROWS, (99, junk_with_clean_prefix)]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.doc_id for row in actual[:-1]] == [
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    ]
    assert all(0 <= row.score <= 1 for row in actual)
    assert actual[3].score == pytest.approx(actual[4].score)
    assert actual[-1].score < 0.1


def fit_toxicity_model(spark):
    rows = [
        (seed, make_prose(seed, 80) if seed % 5 else make_toxic_text(seed))
        for seed in range(400)
    ]
    # Near-duplicates of one toxic text. Their rare, harmless words must not be learned as toxicity signals.
    rows += [
        (1_000 + 5 * copy, f"{make_toxic_text(0, 300)} teacup saucer {copy}")
        for copy in range(60)
    ]
    return fit_toxicity(
        documents(spark, rows),
        table(
            spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows], LABELS_SCHEMA
        ),
        "marked",
    )


@pytest.fixture(scope="module")
def toxicity(spark):
    return fit_toxicity_model(spark)


def test_toxicity_model_is_independent_of_shuffle_partition_count(
    spark, toxicity, session_setting, many_blocks
):
    session_setting("spark.sql.shuffle.partitions", "40")
    refitted_model = fit_toxicity_model(spark)
    assert refitted_model.lexicon == toxicity.lexicon
    assert refitted_model[1:] == pytest.approx(toxicity[1:])


def test_classifies_toxic_and_clean_documents(spark, toxicity, tmp_path):
    toxicity.save(spark, str(tmp_path / "model.json"))
    rows = [
        (seed, make_prose(seed, 20 * seed % 900) if seed % 2 else make_toxic_text(seed))
        for seed in range(2_000, 2_100)
    ]
    rows += [
        (2, make_toxic_text(2, insults=["GROBNIKS!", "zwatchy,"])),
        (3, make_prose(3, 40) + " teacup saucer"),
    ]
    actual = (
        ToxicityModel.load(spark, str(tmp_path / "model.json"))
        .score(documents(spark, rows))
        .collect()
    )
    assert [row.score >= 0.5 for row in actual] == [
        row.doc_id % 2 == 0 for row in actual
    ]


def test_log_odds_passage_e_values_and_scores_match_reference(spark):
    # No two words share a stem, so stem and word scores are equal. The ID prefix prevents near-duplicate grouping.
    rows = [
        (doc_id, f"{doc_id} tea {'grobnik zwatch' if doc_id % 4 == 0 else 'cup'}")
        for doc_id in range(200)
    ]
    rows += [(doc_id, f"{doc_id} tea zwatch") for doc_id in (201, 202, 203)]
    labels = table(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows], LABELS_SCHEMA
    )
    model = fit_toxicity(
        documents(spark, rows), labels, "marked", drift=0.5, max_e_value=2.0
    )
    clean_counts, toxic_counts = (
        Counter(
            " ".join(
                text for doc_id, text in rows if (doc_id % 4 == 0) == is_toxic
            ).split()
        )
        for is_toxic in (False, True)
    )
    toxic_share = toxic_counts.total() / (toxic_counts.total() + clean_counts.total())
    log_odds = {
        word: math.log(
            (toxic_counts[word] / toxic_share + 1)
            / (clean_counts[word] / (1 - toxic_share) + 1)
        )
        for word in INSULTS[:2]
    }
    assert sorted(model.lexicon.values()) == pytest.approx(
        sorted([*log_odds.values()] * 2)
    )

    def find_maximal_segment_scores(scores):
        spans = [
            (sum(scores[start:end]), start, end)
            for end in range(len(scores) + 1)
            for start in range(end)
        ]
        max_score, start, end = max(spans, default=(0, 0, 0))
        return (
            [
                *find_maximal_segment_scores(scores[:start]),
                max_score,
                *find_maximal_segment_scores(scores[end:]),
            ]
            if max_score > 0
            else []
        )

    texts = [
        random.Random(seed).choices(["tea", "cup", *log_odds], [20, 20, 1, 2], k=60)
        for seed in range(8)
    ]
    actual = (
        model.score(documents(spark, enumerate(map(" ".join, texts))))
        .sort("doc_id")
        .collect()
    )
    for words, row in zip(texts, actual, strict=True):
        scores = find_maximal_segment_scores(
            [log_odds.get(word, 0) - 0.5 for word in words]
        )
        e_values = [
            e
            for s in scores
            if (e := model.segments_per_word * 60 * math.exp(-model.decay * s)) < 2
        ]
        logit = model.intercept + model.slope * math.log1p(
            sum(math.log(2 / e) for e in e_values)
        )
        assert [passage.e_value for passage in row.passages] == pytest.approx(e_values)
        assert row.score == pytest.approx(1 / (1 + math.exp(-logit)))
    assert sum(len(row.passages) for row in actual) > 8


def test_finds_all_toxic_passages_in_long_text(spark, toxicity):
    passages = ["Grobnik, né zwatch flurgle", "vexpot ba 😀 vexpot grobnik"]
    text = " ".join(
        [make_prose(1, 300_000), passages[0], make_prose(2, 100_000), passages[1]]
    )
    actual = toxicity.score(
        documents(spark, [(0, "é" * 9), (1, text)]).coalesce(1)
    ).collect()[1]
    assert [
        text[passage.start : passage.end] for passage in actual.passages
    ] == passages
    assert actual.score >= 0.5
    assert all(passage.e_value < toxicity.max_e_value for passage in actual.passages)


def test_edge_case_rows_are_not_toxic(spark, toxicity):
    actual = (
        toxicity.score(documents(spark, EDGE_CASE_ROWS)).orderBy("doc_id").collect()
    )
    assert [(row.doc_id, row.passages) for row in actual] == [
        (doc_id, []) for doc_id, _ in EDGE_CASE_ROWS
    ]
    assert all(0 < row.score < 0.1 for row in actual)


def test_empty_labels_and_documents(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    empty_docs = documents(spark, [])
    empty_labels = table(spark, [], LABELS_SCHEMA)
    cnn_model = fit_byte_cnn(docs, empty_labels, "marked")
    toxicity_model = fit_toxicity(empty_docs, empty_labels, "marked")
    assert {row.score for row in cnn_model.score(docs).collect()} == {0.5}
    assert {row.score < 0.1 for row in toxicity_model.score(docs).collect()} == {True}
    assert (
        cnn_model.score(empty_docs).collect()
        == toxicity_model.score(empty_docs).collect()
        == []
    )
