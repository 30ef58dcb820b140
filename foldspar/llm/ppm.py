"""Prediction by partial matching (PPM): the code length of documents under a pretrained byte-context model.

A byte is coded in the longest context that it followed in training. Every longer context that exists costs
an escape first, and the bytes it could have predicted are excluded from the shorter ones (Cleary and Witten,
1984). Below the empty context, the model falls back to a uniform distribution over the bytes not yet excluded.

The trie is a table with one row per node. A node is a byte string, packed into an integer after a leading 1 bit,
so its parent is ``node >> 8``. The bytes that follow a context also follow its lower-order suffix.
Excluding them therefore only rescales the lower-order context, by a factor that is stored with the escape.
"""

import math
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    log10,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
)

from foldspar.functions.columns import ColumnLike, fill_null
from foldspar.llm.batches import wrap_bytes, flatten_bytes
from foldspar.llm.counts import (
    MAX_BROADCAST_KEYS,
    count_keys,
    find_heavy_hitters,
    sum_over_keys,
)
from foldspar.llm.frames import select_id_and_text, text_or_empty
from foldspar.llm.words import sliding_uint64
from foldspar.operators.joins import join_lookup
from foldspar.sources import storage
from foldspar.sources.storage import checkpoint

# Sentinel bytes that never occur in UTF-8. START pads the context before a text, and END is coded after it.
START, END = b"\xfe", b"\xff"
N_SYMBOLS = 256
MAX_ORDER = 6

# Each method gives the weight of a byte seen `count` times. The escape's weight is the number of distinct bytes.
ESCAPE_METHODS = {"C": lambda count: count, "D": lambda count: 2 * count - 1}


def validate_ppm_params(order: int, escape: str) -> None:
    """Raise ``ValueError`` for an out-of-range order (nodes must fit in 64 bits) or an unknown escape method."""
    if not 0 <= order <= MAX_ORDER or escape not in ESCAPE_METHODS:
        raise ValueError(
            f"order must be from 0 to {MAX_ORDER}, and escape one of {list(ESCAPE_METHODS)}"
        )


def code_lengths(scores: DataFrame, id_column: str) -> DataFrame:
    """Convert each ``id``'s ``log10_probability``, summed over its ``n_keys`` symbols, to a code length in bits."""
    code_bits = -col("log10_probability") / math.log10(2)
    return scores.select(
        col("id").alias(id_column),
        (col("n_keys") - 1).alias("n_bytes"),
        "log10_probability",
        code_bits.alias("code_bits"),
        (code_bits / col("n_keys")).alias("bits_per_byte"),
    )


def find_leaves(
    texts: pa.Array, order: int, fold_case: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf node of every byte and END marker in the texts, and each text's offsets into that array."""
    data, offsets = flatten_bytes(
        wrap_bytes(pc.ascii_lower(texts) if fold_case else texts, START * order, END)
    )
    nodes = (sliding_uint64(data, ">") >> 8 * (7 - order)) | (1 << 8 * (order + 1))
    cross_boundary_indices = (offsets[1:, None] - np.arange(1, order + 1)).ravel()
    return np.delete(nodes, cross_boundary_indices).view(
        np.int64
    ), offsets - order * np.arange(len(offsets))


def _suffix(node_column: str, length: Column) -> Column:
    marker = call_function("shiftleft", lit(1).cast("long"), 8 * length)
    return pmod(node_column, marker) + marker


def _with_suffixes(leaves: DataFrame, order: int) -> DataFrame:
    exploded = leaves.withColumn("length", explode(sequence(lit(1), lit(order + 1))))
    return exploded.withColumn("node", _suffix("key", col("length"))).withColumn(
        "context", shiftright("node", 8)
    )


class PpmModel(NamedTuple):
    """A trained model. ``nodes`` holds conditional byte probabilities, and ``escapes`` each context's escape cost."""

    nodes: DataFrame
    escapes: DataFrame
    order: int
    fold_case: bool

    def score(
        self,
        docs: DataFrame,
        id_column: str = "doc_id",
        text: ColumnLike = "text",
        broadcast_keys: int = MAX_BROADCAST_KEYS,
    ) -> DataFrame:
        """Return each input row's id, ``n_bytes``, ``log10_probability``, ``code_bits`` and ``bits_per_byte``.

        The END marker is coded as an extra byte, and counts as one in ``bits_per_byte``. Null text is treated as
        empty. Ids are passed through, so they may be null or duplicated. Other columns are ignored, and empty input
        returns no rows. Long texts are not split, so time and memory grow linearly with text length.
        """
        leaves = self.nodes.filter(col("length") == self.order + 1)
        scores = sum_over_keys(
            select_id_and_text(docs, id_column, text),
            partial(find_leaves, order=self.order, fold_case=self.fold_case),
            find_heavy_hitters(leaves, broadcast_keys).select(
                col("node").alias("key"), "log10_probability"
            ),
            self._walk,
        )
        return code_lengths(scores, id_column)

    def save(self, folder: str) -> None:
        """Save the model to a new folder. ``model.json`` is written last and serves as the completion marker."""
        spark = self.nodes.sparkSession
        folder = storage.output_folder(spark, folder, "ppm")
        storage.save_table(self.nodes, storage.join(folder, "nodes"))
        storage.save_table(self.escapes, storage.join(folder, "escapes"))
        settings = {"order": self.order, "fold_case": self.fold_case}
        storage.write_json(spark, storage.join(folder, "model.json"), settings)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model written by ``save``, to score other corpora without retraining."""
        settings = storage.read_json(spark, storage.join(folder, "model.json"))
        return cls(
            *[
                spark.read.parquet(storage.join(folder, name))
                for name in ("nodes", "escapes")
            ],
            **settings,
        )

    def _walk(self, leaves: DataFrame) -> DataFrame:
        """Score each leaf from order 0 upwards: a match replaces the log probability, and a miss adds the escape."""
        steps = _with_suffixes(checkpoint(leaves), self.order)
        steps = join_lookup(
            steps, self.nodes.select("node", "log10_probability"), ["node"]
        )
        steps = join_lookup(steps, self.escapes, ["context"])
        log_prob = aggregate(
            sort_array(
                collect_list(struct("length", "log10_probability", "log10_escape"))
            ),
            lit(-math.log10(N_SYMBOLS)),
            lambda acc, step: coalesce(
                step["log10_probability"], acc + fill_null(step["log10_escape"], 0.0)
            ),
        )
        return steps.groupBy("key").agg(log_prob.alias("log10_probability"))


def fit_ppm(
    docs: DataFrame,
    text: ColumnLike = "text",
    order: int = 4,
    escape: str = "D",
    fold_case: bool = False,
) -> PpmModel:
    """Fit a PPM model on all contexts of up to ``order`` bytes in all rows, without pruning.

    Duplicate rows are each counted, and null text is treated as empty. A model fitted on no rows codes every byte
    in eight bits. ``fold_case`` lowercases ASCII letters in both training and scoring.
    """
    validate_ppm_params(order, escape)
    leaves = count_keys(
        docs.select(text_or_empty(text)),
        partial(find_leaves, order=order, fold_case=fold_case),
    )
    counts = (
        _with_suffixes(leaves, order)
        .groupBy("node", "context", "length")
        .agg(F.sum("count").alias("count"))
    )
    weight = ESCAPE_METHODS[escape](col("count"))
    # A context has at most 256 children, which bounds skew in this window and on both sides of the join below.
    total = F.sum(weight + 1).over(Window.partitionBy("context"))
    nodes = checkpoint(counts.withColumns({"weight": weight, "total": total}))

    suffix_nodes = nodes.select(
        *[col(name).alias(f"shorter_{name}") for name in ("node", "weight", "total")]
    )
    joined = nodes.join(
        suffix_nodes, _suffix("node", col("length") - 1) == col("shorter_node"), "left"
    )
    suffix_total = F.max(fill_null("shorter_total", N_SYMBOLS))
    excluded_weight = F.sum(fill_null("shorter_weight", 1))
    rescaled_escape = (
        F.count("*") / F.max("total") * suffix_total / (suffix_total - excluded_weight)
    )
    escapes = checkpoint(
        joined.groupBy("context").agg(log10(rescaled_escape).alias("log10_escape"))
    )
    log_prob = log10(col("weight") / col("total")).alias("log10_probability")
    return PpmModel(
        nodes.select("node", "length", "count", log_prob), escapes, order, fold_case
    )
