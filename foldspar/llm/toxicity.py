"""Toxic passage detection using maximal-scoring segments of word log-odds.

1. Each word, or its stem, is scored by its log-odds of appearing in a toxic rather than a clean document, under an
   informative Dirichlet prior (Monroe, Colaresi and Quinn, 2008). A ``drift`` penalty is subtracted per word, so that
   neutral text lowers a passage's score.
2. One linear scan finds all maximal segments of a document (Ruzzo and Tompa, 1999).
3. A clean text of n words has about ``K n exp(-lambda s)`` segments scoring at least s, so its top score follows an
   extreme-value distribution (Karlin and Altschul, 1990). That expected count is a segment's E-value. A document's
   evidence sums ``log(max_e_value / e_value)`` over its significant segments, and Platt scaling maps it to a probability.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    exp,
    lit,
    log,
    log1p,
    min_by,
    pmod,
    size,
    transform,
    try_divide,
    xxhash64,
)

from foldspar.functions.columns import ColumnLike, fill_null
from foldspar.functions.scores import sigmoid
from foldspar.llm.batches import (
    Batches,
    lengths_to_offsets,
    map_batches,
    slice_text_batches,
)
from foldspar.llm.frames import select_id_and_text, column_type_ddl
from foldspar.llm.samples import sample_labelled_docs
from foldspar.llm.words import ASCII_NON_ALPHANUMERIC, Words, shingle_sets, split_words
from foldspar.sources import storage

STEM_CHARACTERS = 4
N_FOLDS = 3
# Weaker associations mostly reflect the languages and topics of the labelled documents.
MIN_LOG_ODDS = 2.0

_FAMILY_SHINGLE_WORDS = 5
_EVIDENCE_BINS_PER_UNIT = 50
_SAMPLE_BYTES_PER_TASK = 8 << 20
_SEGMENTS_DDL = "array<struct<start: long, end: long, score: double>>"


def find_maximal_segments(
    sums_before: Sequence[float], sums_after: Sequence[float]
) -> list[tuple[int, int]]:
    """Find all maximal-scoring segments in linear time, as inclusive (first, last) indices into the positive scores.

    ``sums_before`` and ``sums_after`` are the prefix sums of all scores just before and just after each positive one.
    """
    # Each entry links to the nearest earlier entry with a lower starting sum, so no search visits an entry twice.
    stack: list[tuple[int, int, int]] = []
    for last, end_sum in enumerate(sums_after):
        first, predecessor = last, len(stack) - 1
        while True:
            while (
                predecessor >= 0
                and sums_before[stack[predecessor][0]] >= sums_before[first]
            ):
                predecessor = stack[predecessor][2]
            if predecessor < 0 or sums_after[stack[predecessor][1]] >= end_sum:
                break
            merge_index = predecessor
            first, _, predecessor = stack[merge_index]
            del stack[merge_index:]
        stack.append((first, last, predecessor))
    return [(first, last) for first, last, _ in stack]


def _token_keys(words: Words) -> np.ndarray:
    """Return two rows of keys: word hashes, and stem hashes bitwise-inverted to distinguish them from word hashes."""
    return np.stack([words.hashes(), ~words.stems(STEM_CHARACTERS).hashes()]).view(
        np.int64
    )


def _find_segments(
    docs: DataFrame, lexicon: dict[int, float], drift: float
) -> DataFrame:
    """Return ``id``, ``n_words`` and all maximal ``segments`` for each row, with offsets in code points."""
    lexicon_broadcast = docs.sparkSession.sparkContext.broadcast(lexicon)

    def scan_batches(batches: Batches) -> Iterator[dict]:
        index = pd.Index([*lexicon_broadcast.value], np.int64)
        log_odds = np.array([*lexicon_broadcast.value.values(), 0.0])
        for batch in slice_text_batches(batches):
            words = split_words(batch["text"], ASCII_NON_ALPHANUMERIC)
            scores = (
                np.maximum(
                    *[log_odds[index.get_indexer(keys)] for keys in _token_keys(words)]
                )
                - drift
            )
            count_continuation_bytes = np.flatnonzero(
                words.data & 0xC0 == 0x80
            ).searchsorted
            text_starts = lengths_to_offsets(
                pc.binary_length(batch["text"]).to_numpy() + 1
            )
            segments = [[] for _ in range(len(batch))]
            for row in np.unique(
                np.searchsorted(words.bounds, np.flatnonzero(scores > 0), "right") - 1
            ):
                doc_slice = slice(words.bounds[row], words.bounds[row + 1])
                prefix_sums = np.cumulative_sum(scores[doc_slice], include_initial=True)
                positive_idx = np.flatnonzero(scores[doc_slice] > 0)
                first_idx, last_idx = positive_idx[
                    np.array(
                        find_maximal_segments(
                            prefix_sums[positive_idx].tolist(),
                            prefix_sums[positive_idx + 1].tolist(),
                        )
                    ).T
                ]
                offsets = np.stack(
                    [
                        words.starts[doc_slice][first_idx],
                        words.ends[doc_slice][last_idx],
                    ]
                )
                offsets -= (
                    text_starts[row]
                    + count_continuation_bytes(offsets)
                    - count_continuation_bytes(text_starts[row])
                )
                segments[row] = list(
                    zip(
                        *offsets.tolist(),
                        (prefix_sums[last_idx + 1] - prefix_sums[first_idx]).tolist(),
                    )
                )
            yield {
                "id": batch["id"],
                "n_words": np.diff(words.bounds),
                "segments": segments,
            }

    return map_batches(
        docs,
        scan_batches,
        f"id {column_type_ddl(docs, 'id')}, n_words long, segments {_SEGMENTS_DDL}",
    )


class ToxicityModel(NamedTuple):
    """Log-odds by token hash, extreme-value distribution parameters for clean text, and Platt scaling coefficients."""

    lexicon: dict[int, float]
    drift: float
    max_e_value: float
    segments_per_word: float
    decay: float
    intercept: float = 0.0
    slope: float = 0.0

    def score(
        self, docs: DataFrame, id_column: str = "doc_id", text: ColumnLike = "text"
    ) -> DataFrame:
        """Return the id, ``n_words``, ``passages``, ``evidence`` and ``score`` (a probability) for each input row.

        ``passages`` lists every significant segment in order, with its ``start`` and exclusive ``end`` in code
        points, its ``score`` and its ``e_value``. Texts with no passages, including null or empty texts, get the
        lowest score. Ids are passed through, so they may be null or duplicated. Other columns are ignored, and
        empty input returns no rows. Long texts are not truncated; time and memory are linear in text length.
        """
        with_evidence = self._weigh(
            _find_segments(
                select_id_and_text(docs, id_column, text), self.lexicon, self.drift
            )
        )
        score = sigmoid(self.intercept + self.slope * log1p("evidence"))
        return with_evidence.select(
            col("id").alias(id_column),
            "n_words",
            "passages",
            "evidence",
            score.alias("score"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        storage.write_json(
            spark, path, self._asdict() | {"lexicon": list(self.lexicon.items())}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        state = storage.read_json(spark, path)
        return cls(**state | {"lexicon": dict(state["lexicon"])})

    def _weigh(self, doc_segments: DataFrame) -> DataFrame:
        def log_e_value(segment: Column) -> Column:
            return (
                log(self.segments_per_word * col("n_words"))
                - self.decay * segment["score"]
            )

        def segment_evidence(segment: Column) -> Column:
            return math.log(self.max_e_value) - log_e_value(segment)

        significant = F.filter(
            "segments", lambda segment: segment_evidence(segment) > 0
        )
        passages = transform(
            significant,
            lambda segment: segment.withField("e_value", exp(log_e_value(segment))),
        )
        evidence = aggregate(
            significant, lit(0.0), lambda acc, segment: acc + segment_evidence(segment)
        )
        return doc_segments.withColumns({"passages": passages, "evidence": evidence})


def _deduplicate_by_minhash(sample: DataFrame) -> DataFrame:
    """Keep one document per MinHash and label, and assign it to a cross-validation fold.

    Near-duplicates usually share their minimum shingle hash. If kept, they would make all their words look predictive.
    """

    def add_minhash(batches: Batches) -> Iterator[dict]:
        for batch in slice_text_batches(batches):
            shingle_hashes = shingle_sets(batch["text"], _FAMILY_SHINGLE_WORDS)
            minhashes = np.array(
                [hashes[:1].sum() for hashes in shingle_hashes], np.uint64
            ).view(np.int64)
            yield {
                "family": minhashes,
                **{name: batch[name] for name in batch.column_names},
            }

    with_minhash = map_batches(
        sample, add_minhash, "family long, lot long, text string, label int"
    )
    deduplicated = with_minhash.groupBy("family", "label").agg(
        min_by("text", "lot").alias("text")
    )
    return deduplicated.select(
        "text",
        "label",
        pmod(xxhash64("family"), lit(N_FOLDS)).cast("int").alias("fold"),
    )


def _count_tokens(sample: DataFrame) -> DataFrame:
    """Count each key by fold and label, in ``n_<fold>_<label>`` columns. A word counts once per document."""
    count_columns = [f"n_{fold}_{label}" for fold in range(N_FOLDS) for label in (0, 1)]

    def count_batch_tokens(batches: Batches) -> Iterator[dict]:
        for batch in slice_text_batches(batches):
            words = split_words(batch["text"], ASCII_NON_ALPHANUMERIC)
            codes, keys = pd.factorize(_token_keys(words).ravel())
            (word_codes, stem_codes), word_to_stem = codes.reshape(2, -1), np.zeros(
                len(keys), int
            )
            word_to_stem[word_codes] = stem_codes
            distinct_words = (
                pd.unique(word_codes[start:end])
                for start, end in pairwise(words.bounds)
            )
            doc_codes = [
                np.concatenate([doc_words, word_to_stem[doc_words]])
                for doc_words in distinct_words
            ]
            column_idx = np.repeat(
                2 * batch["fold"].to_numpy() + batch["label"].to_numpy(),
                [*map(len, doc_codes)],
            )
            counts = np.bincount(
                np.concatenate(doc_codes) * len(count_columns) + column_idx,
                minlength=len(keys) * len(count_columns),
            )
            yield {
                "key": keys,
                **dict(zip(count_columns, counts.reshape(-1, len(count_columns)).T)),
            }

    partial_counts = map_batches(
        sample,
        count_batch_tokens,
        ", ".join(f"{name} long" for name in ["key", *count_columns]),
    )
    return partial_counts.groupBy("key").agg(
        *[F.sum(name).alias(name) for name in count_columns]
    )


def _fit_lexicon(
    counts: DataFrame, folds: Sequence[int], prior_count: float, min_z: float
) -> dict[int, float]:
    """Return the log-odds of tokens associated with toxic documents at a z-score of at least ``min_z``.

    The prior adds ``prior_count`` pseudocounts per token, split between the labels in proportion to their token totals.
    """
    clean, toxic = (sum(col(f"n_{fold}_{label}") for fold in folds) for label in (0, 1))
    n_clean, n_toxic = counts.agg(F.sum(clean), F.sum(toxic)).first()
    if not n_clean or not n_toxic:
        return {}
    toxic_rate = n_toxic / (n_clean + n_toxic)
    log_odds = log(toxic / toxic_rate + prior_count) - log(
        clean / (1 - toxic_rate) + prior_count
    )
    total = clean + toxic
    deviance = 2 * sum(
        fill_null(n * log(try_divide(n, total * rate)), 0.0)
        for n, rate in ((toxic, toxic_rate), (clean, 1 - toxic_rate))
    )
    return dict(
        counts.where((log_odds >= MIN_LOG_ODDS) & (deviance >= min_z**2))
        .select("key", log_odds)
        .collect()
    )


def _fit_platt_scaling(labelled_evidence: DataFrame) -> tuple[float, float]:
    """Fit a logistic regression of the label (in ``id``) on log(1 + evidence), with label smoothing (Platt, 1999)."""
    evidence_bin = (
        ceil(log1p("evidence") * _EVIDENCE_BINS_PER_UNIT) / _EVIDENCE_BINS_PER_UNIT
    )
    bins = sorted(labelled_evidence.groupBy(evidence_bin, "id").count().collect())
    bin_values, labels, counts = np.array(bins, float).reshape(-1, 3).T
    targets = np.where(
        labels == 1, 1 - 1 / (counts @ labels + 2), 1 / (counts @ (1 - labels) + 2)
    )
    features = np.stack([np.ones_like(bin_values), bin_values], axis=1)
    # With few or no labels, weak L2 regularization favours a positive slope and a low score for text with no evidence.
    prior_weights = np.array([-3.0, 2.0])
    reg_param = 0.01
    # Using this upper bound on the Hessian guarantees that the updates do not overshoot.
    inverse_hessian_bound = np.linalg.inv(
        (features.T * counts / 4) @ features + reg_param * np.eye(2)
    )
    weights = prior_weights.copy()
    for _ in range(5_000):
        errors = np.exp(-np.logaddexp(0, -features @ weights)) - targets
        weights -= inverse_hessian_bound @ (
            (counts * errors) @ features + reg_param * (weights - prior_weights)
        )
    return float(weights[0]), max(float(weights[1]), 0.0)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    id_column: str = "doc_id",
    text: ColumnLike = "text",
    max_rows: int = 30_000,
    max_bytes: int = 128 << 20,
    prior_count: float = 1.0,
    min_z: float = 4.0,
    drift: float = 0.03,
    max_e_value: float = 0.1,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on a sample of at most ``max_rows`` labelled documents and ``max_bytes`` of untruncated text.

    The sample size also bounds the lexicon size. The extreme-value and Platt calibrations use out-of-fold segments,
    so they reflect unseen text. See ``samples.sample_labelled_docs`` for how edge-case rows are handled.
    Unless both labels are present, no passages are found and all texts get the same score: low, unless every label is 1.
    """
    sample = sample_labelled_docs(
        docs, labels, label, max_rows, max_bytes, seed, id_column, text
    )
    # The session's shuffle partition count is sized for the corpus and would spread the sample over thousands of tasks.
    n_tasks = max(1, math.ceil(max_bytes / _SAMPLE_BYTES_PER_TASK))
    sample = storage.checkpoint(
        _deduplicate_by_minhash(sample.coalesce(n_tasks)).coalesce(n_tasks)
    )
    counts = storage.checkpoint(_count_tokens(sample).coalesce(n_tasks))
    folds = range(N_FOLDS)
    held_out_segments = None
    for fold in folds:
        lexicon = _fit_lexicon(
            counts, [other for other in folds if other != fold], prior_count, min_z
        )
        held_out_docs = sample.where(col("fold") == fold).select(
            col("label").alias("id"), "text"
        )
        segments = _find_segments(held_out_docs, lexicon, drift)
        held_out_segments = (
            segments if held_out_segments is None else held_out_segments.union(segments)
        )
    held_out_segments = storage.checkpoint(held_out_segments)

    doc_score = aggregate("segments.score", lit(0.0), lambda acc, score: acc + score)
    sums = [
        fill_null(F.sum(value), 0)
        for value in (col("n_words"), size("segments"), doc_score)
    ]
    n_words, n_segments, total_score = (
        held_out_segments.where("id = 0").agg(*sums).first()
    )
    # Smooth with one pseudo-segment of score 1, which corresponds to the decay rate of exact log-odds.
    extreme_value_params = (n_segments + 1) / (n_words + 1), (n_segments + 1) / (
        total_score + 1
    )
    model = ToxicityModel(
        _fit_lexicon(counts, folds, prior_count, min_z),
        drift,
        max_e_value,
        *extreme_value_params,
    )
    intercept, slope = _fit_platt_scaling(model._weigh(held_out_segments))
    return model._replace(intercept=intercept, slope=slope)
