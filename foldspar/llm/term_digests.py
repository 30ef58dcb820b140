"""Per-group term counts keyed by fixed-width hashes, with the term strings joined back only at the end.

Each task writes its partial counts, including the term strings, without a shuffle. Later stages identify a term by
its ``digest``. Hash collisions are detected by comparing each digest's minimum and maximum term, and resolved with
a ``variant`` number, so the counts are exact. The collision check is the only shuffle that carries term strings.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from foldspar.functions.columns import fill_null
from foldspar.llm.batches import Batches, to_list_array, map_batches
from foldspar.llm.frames import keep_ids
from foldspar.llm.postings import build_postings, run_starts, iter_text_shards
from foldspar.llm.words import ASCII_NON_LETTERS
from foldspar.operators.joins import join_lookup
from foldspar.sources import storage

TERM_KEY = ("digest", "variant")

_TERM_COUNTS_DDL = "term string, lang_no long, cells array<struct<group_no: long, count: long, n_texts: long>>"


def _count_terms(batches: Batches) -> Iterator[dict]:
    """Emit one row per shard, term and language, with a ``cells`` entry for each group that contains the term."""
    for unsorted_shard in iter_text_shards(batches):
        shard = unsorted_shard.sort_by(
            [("lang_no", "ascending"), ("group_no", "ascending")]
        )
        term_strings, term_ids, text_indices, counts, _ = build_postings(
            shard, ASCII_NON_LETTERS
        )
        group_ids = shard["group_no"].to_numpy()[text_indices]
        cell_starts = run_starts(term_ids, group_ids)
        cells = pa.StructArray.from_arrays(
            [
                group_ids[cell_starts],
                np.add.reduceat(counts, cell_starts),
                np.diff(cell_starts, append=len(term_ids)),
            ],
            ["group_no", "count", "n_texts"],
        )
        term_ids = term_ids[cell_starts]
        lang_ids = shard["lang_no"].to_numpy()[text_indices[cell_starts]]
        row_starts = run_starts(term_ids, lang_ids)
        yield {
            "term": term_strings.take(term_ids[row_starts]),
            "lang_no": lang_ids[row_starts],
            "cells": to_list_array(cells, np.append(row_starts, len(cells))),
        }


def _materialize(df: DataFrame, name: str) -> DataFrame:
    return storage.save_table(df, storage.output_folder(df.sparkSession, None, name))


@dataclass(frozen=True)
class DigestedTerms:
    """Partial term counts (``tallies``) and a ``term`` lookup table (``spellings``), both keyed by ``TERM_KEY``."""

    tallies: DataFrame
    spellings: DataFrame

    @classmethod
    def of(cls, texts: DataFrame, digest_bits: int = 64) -> Self:
        """Count the terms (runs of letters, ASCII-lowercased) in ``text`` by ``lang_no`` and ``group_no``."""
        if not 1 <= digest_bits <= 64:
            raise ValueError("digest_bits must lie between 1 and 64")
        counts = _materialize(
            map_batches(
                texts.select("lang_no", "group_no", "text"),
                _count_terms,
                _TERM_COUNTS_DDL,
            ),
            "tallies",
        )
        counts = counts.withColumn(
            "digest", shiftrightunsigned(xxhash64("term"), 64 - digest_bits)
        )
        min_max_terms = counts.groupBy("digest").agg(
            F.min("term").alias("term"), F.max("term").alias("largest")
        )
        digests = _materialize(
            min_max_terms.selectExpr("digest", "term", "term != largest AS collides"),
            "spellings",
        )
        term_lookup = digests.selectExpr("digest", "term", "0 AS variant")
        collisions = digests.filter("collides")
        if collisions.isEmpty():
            return cls(counts.drop("term").withColumn("variant", lit(0)), term_lookup)

        colliding_terms = keep_ids(
            counts.select("digest", "term"), "digest", collisions.select("digest")
        ).distinct()
        variants = colliding_terms.withColumn(
            "variant",
            row_number().over(Window.partitionBy("digest").orderBy("term")) - 1,
        )
        extra_variants = storage.checkpoint(variants.filter("variant > 0"))
        keyed_counts = join_lookup(
            counts, extra_variants.drop("digest"), ["term"]
        ).withColumn("variant", fill_null("variant", 0))
        return cls(keyed_counts.drop("term"), term_lookup.unionByName(extra_variants))

    def vocabulary(self, min_texts: int) -> DataFrame:
        """Return terms in at least ``min_texts`` texts of a language, with ``lang_count`` and per-group ``cells``."""
        key_columns = ["lang_no", *TERM_KEY]
        # Both aggregations share one shuffle. Skew is bounded: a term has at most one row per shard and language.
        frequent_terms = (
            self.tallies.repartition("lang_no", "digest")
            .select(*key_columns, inline("cells"))
            .groupBy(*key_columns, "group_no")
            .agg(F.sum("count").alias("count"), F.sum("n_texts").alias("n_texts"))
            .groupBy(*key_columns)
            .agg(
                F.sum("n_texts").alias("n_texts"),
                F.sum("count").alias("lang_count"),
                collect_list(struct("group_no", "count")).alias("cells"),
            )
            .filter(col("n_texts") >= min_texts)
        )
        return _materialize(frequent_terms.drop("n_texts"), "vocabulary")

    def spell(self, df: DataFrame) -> DataFrame:
        """Join the ``term`` column onto ``df`` by ``TERM_KEY``, shuffling only the term strings for its digests."""
        df = storage.checkpoint(df)
        return join_lookup(
            df, keep_ids(self.spellings, "digest", df.select("digest")), TERM_KEY
        )
