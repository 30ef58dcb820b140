"""Word n-gram counting and sentence scoring with a back-off model. Both use DataFrames, so their size is unbounded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    least,
    lit,
    posexplode_outer,
    raise_error,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from foldspar.functions.columns import ColumnLike, column, fill_null
from foldspar.operators.joins import join_lookup, estimate_table_bytes
from foldspar.sources.storage import checkpoint

SENTENCE_START = "<s>"
SENTENCE_END = "</s>"
UNKNOWN_WORD = "<unk>"


def _sequence(words: ColumnLike) -> Column:
    return concat(lit([SENTENCE_START]), column(words), lit([SENTENCE_END])).alias(
        "_sequence"
    )


def _explode_ngrams(sequences: DataFrame, order: int) -> DataFrame:
    """Emit every ``ngram`` ending at each position (``place``) after the start marker, with its ``context``."""
    with_position = sequences.withColumn(
        "place", explode(sequence(lit(2), size("_sequence")))
    )
    with_length = with_position.withColumn(
        "length", explode(sequence(lit(1), least("place", lit(order))))
    )
    start = col("place") - col("length") + 1
    length = col("length")
    text_cols = {
        name: array_join(F.slice("_sequence", start, n_tokens), " ")
        for name, n_tokens in (("ngram", length), ("context", length - 1))
    }
    return with_length.withColumns(text_cols).drop("_sequence")


def count_ngrams(df: DataFrame, words: ColumnLike, order: int) -> DataFrame:
    """Return each ``ngram`` of up to ``order`` tokens, including markers, with ``n_words`` and ``n_occurrences``.

    ``probability`` is its relative frequency among n-grams with the same context (all tokens but the last).
    """
    ngrams = _explode_ngrams(df.select(_sequence(words)), order).groupBy(
        "ngram", "context", col("length").alias("n_words")
    )
    counts = checkpoint(ngrams.agg(count("*").alias("n_occurrences")))
    totals = counts.groupBy("context").agg(F.sum("n_occurrences").alias("n_in_context"))
    probability = (col("n_occurrences") / col("n_in_context")).alias("probability")
    return join_lookup(counts, totals, ["context"]).select(
        "ngram", "n_words", "n_occurrences", probability
    )


def sentence_perplexity(
    df: DataFrame, key: str, words: ColumnLike, model: DataFrame, order: int
) -> DataFrame:
    """Compute ``n_words``, ``n_unknown``, ``log10_prob`` and ``perplexity`` per key. The end marker is also scored.

    ``model`` holds each ``ngram`` with its ``log10_prob`` and ``log10_backoff``. A token's score is the log
    probability of its longest matching n-gram plus the back-off weights of the longer contexts. Words with no
    unigram entry are treated as unknown.
    """
    lookup = checkpoint(model.select("ngram", "log10_prob", "log10_backoff"))
    n_bytes = estimate_table_bytes(lookup)
    tokens = df.select(
        column(key).alias("_key"),
        posexplode_outer(column(words)).alias("place", "ngram"),
    )
    is_known = col("log10_prob").isNotNull() & ~col("ngram").isin(
        SENTENCE_START, SENTENCE_END
    )
    token = struct(
        "place", when(is_known, col("ngram")).otherwise(UNKNOWN_WORD).alias("word")
    )
    sorted_tokens = sort_array(collect_list(when(col("place").isNotNull(), token)))
    sequences = (
        join_lookup(tokens, lookup, ["ngram"], n_bytes)
        .groupBy("_key")
        .agg(_sequence(sorted_tokens["word"]))
    )

    ngrams = join_lookup(
        _explode_ngrams(sequences, order),
        lookup.drop("log10_backoff"),
        ["ngram"],
        n_bytes,
    )
    ngrams = join_lookup(
        ngrams,
        lookup.selectExpr("ngram AS context", "log10_backoff"),
        ["context"],
        n_bytes,
    )
    score = aggregate(
        sort_array(collect_list(struct("length", "log10_prob", "log10_backoff"))),
        lit(None).cast("double"),
        lambda acc, ngram: coalesce(
            ngram["log10_prob"], acc + fill_null(ngram["log10_backoff"], 0.0)
        ),
    )
    missing_error = raise_error(
        f"the language model must list {SENTENCE_END} and {UNKNOWN_WORD}"
    )
    scores = ngrams.groupBy("_key", "place").agg(
        coalesce(score, missing_error).alias("score"),
        bool_or(col("ngram") == UNKNOWN_WORD).alias("is_unknown"),
    )
    return scores.groupBy(col("_key").alias(key)).agg(
        (count("*") - 1).cast("int").alias("n_words"),
        count_if("is_unknown").cast("int").alias("n_unknown"),
        F.sum("score").alias("log10_prob"),
        F.pow(10.0, -avg("score")).alias("perplexity"),
    )
