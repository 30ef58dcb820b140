"""A word unigram model with add-one (Laplace) smoothing, used as the baseline for other language-model scores."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log10

from foldspar.functions.columns import ColumnLike, fill_null
from foldspar.llm.counts import (
    MAX_BROADCAST_KEYS,
    count_keys,
    find_heavy_hitters,
    sum_over_keys,
)
from foldspar.llm.frames import select_id_and_text, text_or_empty
from foldspar.llm.words import split_words
from foldspar.sources.storage import checkpoint

_END_OF_TEXT = 0


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    keys = np.insert(words.hashes().view(np.int64), words.bounds[1:], _END_OF_TEXT)
    return keys, words.bounds + np.arange(len(words.bounds))


class UnigramModel(NamedTuple):
    """Token counts keyed by 64-bit hash. A text's tokens are its ASCII-lowercased words followed by one end token."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int

    def score(
        self,
        docs: DataFrame,
        id_column: str = "doc_id",
        text: ColumnLike = "text",
        broadcast_keys: int = MAX_BROADCAST_KEYS,
    ) -> DataFrame:
        """Return the id, ``n_tokens``, ``n_known`` and ``log10_probability`` for each input row.

        Null text is treated as empty, so it contains only the end token.
        """
        count = fill_null("count", 0)
        score_columns = [
            log10((count + 1) / (self.n_tokens + self.n_distinct + 1)).alias(
                "log10_probability"
            ),
            (count > 0).cast("double").alias("n_known"),
        ]
        doc_totals = sum_over_keys(
            select_id_and_text(docs, id_column, text),
            _tokens,
            find_heavy_hitters(self.counts, broadcast_keys).select(
                "key", *score_columns
            ),
            lambda keys: keys.join(self.counts, "key", "left").select(
                "key", *score_columns
            ),
        )
        return doc_totals.select(
            col("id").alias(id_column),
            col("n_keys").alias("n_tokens"),
            col("n_known").cast("long"),
            "log10_probability",
        )


def fit_unigrams(docs: DataFrame, text: ColumnLike = "text") -> UnigramModel:
    """Fit a model by counting the tokens in all rows. With empty input, every token is unknown and has probability 1."""
    counts = checkpoint(count_keys(docs.select(text_or_empty(text)), _tokens))
    return UnigramModel(
        counts, *counts.agg(fill_null(F.sum("count"), 0), F.count("*")).first()
    )
