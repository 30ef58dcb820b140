"""Term distribution divergence between sources of the same language, and the terms that drive it."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    call_function,
    coalesce,
    col,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    row_number,
    try_multiply,
)

from foldspar.functions.columns import ColumnLike, column
from foldspar.llm.frames import top_k_per_group, text_or_empty
from foldspar.llm.term_digests import TERM_KEY, DigestedTerms
from foldspar.operators.joins import join_lookup, estimate_table_bytes
from foldspar.sources.storage import checkpoint

SHARE_SCALE = 10**9

_RESULT_COLUMNS = ("lang", "source", "part", "item", "value", "rank")


def _floor_divide(dividend: Column, divisor: ColumnLike) -> Column:
    return call_function("div", dividend, column(divisor))


def smoothed_share(count: ColumnLike, total: ColumnLike) -> Column:
    """Compute 1 + floor(``SHARE_SCALE`` * (count + 1) / total) exactly, falling back to decimals on 64-bit overflow."""
    smoothed = column(count).cast("long") + 1
    as_long = try_multiply(smoothed, lit(SHARE_SCALE))
    as_decimal = smoothed.cast("decimal(20, 0)") * SHARE_SCALE
    return 1 + coalesce(_floor_divide(as_long, total), _floor_divide(as_decimal, total))


def _chi_squared(observed: str, expected: str) -> Column:
    diff = col(observed) - col(expected)
    return _floor_divide(diff * diff, expected)


def _assign_group_ids(texts: DataFrame) -> DataFrame:
    """Return distinct (``lang``, ``source``) pairs with fixed-width surrogate keys for the pair and the language."""
    groups = (
        texts.select("lang", "source")
        .distinct()
        .withColumn("group_no", monotonically_increasing_id())
    )
    return checkpoint(groups).withColumn(
        "lang_no", F.min("group_no").over(Window.partitionBy("lang"))
    )


def _with_totals(
    groups: DataFrame, vocabulary: DataFrame, count_histogram: DataFrame
) -> DataFrame:
    """Add the vocabulary size ``n_kept``, the smoothed ``total`` and ``lang_total``, and the ``unseen`` term share."""
    group_sizes = count_histogram.groupBy("group_no").agg(
        F.sum(col("count") * col("n_terms")).alias("size")
    )
    lang_stats = vocabulary.groupBy("lang_no").agg(
        F.count("*").alias("n_kept"), F.sum("lang_count").alias("lang_size")
    )
    joined = (
        groups.join(group_sizes, "group_no", "left")
        .join(lang_stats, "lang_no", "left")
        .fillna(0)
    )
    totals = joined.selectExpr(
        "*", "greatest(size + n_kept, 1) AS total", "lang_size + n_kept AS lang_total"
    )
    return checkpoint(totals.withColumn("unseen", smoothed_share(lit(0), "total")))


def _compute_pairwise_divergences(
    vocabulary: DataFrame, count_histogram: DataFrame, groups: DataFrame
) -> DataFrame:
    """Sum the divergence over the vocabulary for each pair of groups in a language, without materializing zero counts.

    Start from a baseline that treats every term as unseen by both groups. Then correct for each group's terms as if
    the other group had not seen them, which needs only the count histogram. Finally, correct for terms seen by both.
    """
    n_bytes = estimate_table_bytes(groups)
    left = groups.select("group_no", "lang_no", "total", "unseen")
    right = left.toDF("other_no", "lang_no", "other_total", "other_unseen")
    share = smoothed_share("count", "total")
    other_share = smoothed_share("other_count", "other_total")
    baseline = _chi_squared("unseen", "other_unseen")
    groups_differ = col("group_no") != col("other_no")

    unseen_by_both = groups.join(right, "lang_no").filter(groups_differ)
    seen_by_one = join_lookup(count_histogram, left, ["group_no"], n_bytes).withColumn(
        "share", share
    )
    seen_by_one = seen_by_one.join(right, "lang_no").filter(groups_differ)
    term_counts = join_lookup(
        vocabulary.select("digest", "cells", inline("cells")),
        left,
        ["group_no"],
        n_bytes,
    )
    pairs = term_counts.withColumn("share", share).select(
        "*", inline("cells").alias("other_no", "other_count")
    )
    seen_by_both = join_lookup(
        pairs.drop("cells", "lang_no").filter(groups_differ),
        right,
        ["other_no"],
        n_bytes,
    )
    seen_by_both = seen_by_both.withColumn("other_share", other_share)

    left_only = _chi_squared("share", "other_unseen")
    right_only = _chi_squared("unseen", "other_share")
    reverse_correction = _chi_squared("other_unseen", "share") - _chi_squared(
        "other_unseen", "unseen"
    )
    contributions = [
        unseen_by_both.select(
            "group_no", "other_no", (col("n_kept") * baseline).alias("value")
        ),
        seen_by_one.select(
            "group_no", "other_no", col("n_terms") * (left_only - baseline)
        ),
        seen_by_one.select("other_no", "group_no", col("n_terms") * reverse_correction),
        seen_by_both.select(
            "group_no",
            "other_no",
            _chi_squared("share", "other_share") - left_only - right_only + baseline,
        ),
    ]
    sums = (
        reduce(DataFrame.union, contributions)
        .groupBy("group_no", "other_no")
        .agg(F.sum("value").alias("value"))
    )
    labeled = join_lookup(
        sums,
        groups.selectExpr("group_no AS other_no", "source AS item"),
        ["other_no"],
        n_bytes,
    )
    rank = row_number().over(
        Window.partitionBy("group_no").orderBy(desc("value"), "item")
    )
    return labeled.select(
        "group_no", lit("pair").alias("part"), "item", "value", rank.alias("rank")
    )


def _find_overrepresented_terms(
    terms: DigestedTerms, vocabulary: DataFrame, groups: DataFrame, n_terms: int
) -> DataFrame:
    """Return each group's top terms. Only the top-scoring candidates, including ties, are resolved to strings."""
    term_counts = vocabulary.select(*TERM_KEY, "lang_count", inline("cells"))
    shares = {
        "share": smoothed_share("count", "total"),
        "lang_share": smoothed_share("lang_count", "lang_total"),
    }
    scored = (
        join_lookup(
            term_counts, groups.select("group_no", "total", "lang_total"), ["group_no"]
        )
        .withColumns(shares)
        .filter("share > lang_share")
        .select(
            "group_no", *TERM_KEY, _chi_squared("share", "lang_share").alias("value")
        )
    )
    top_scores = top_k_per_group(scored, ["group_no"], [desc("value")], n_terms)
    cutoffs = top_scores.groupBy("group_no").agg(F.min("value").alias("cutoff"))
    candidates = terms.spell(
        join_lookup(scored, cutoffs, ["group_no"]).filter("value >= cutoff")
    )
    ranked = top_k_per_group(
        candidates, ["group_no"], [desc("value"), asc("term")], n_terms
    )
    return ranked.select(
        "group_no",
        lit("term").alias("part"),
        col("term").alias("item"),
        "value",
        "rank",
    )


def audit_sources(
    docs: DataFrame,
    text: ColumnLike = "text",
    lang: ColumnLike = "lang",
    source: ColumnLike = "source",
    *,
    min_texts: int = 3,
    n_terms: int = 200,
    digest_bits: int = 64,
) -> DataFrame:
    """Return chi-squared term divergences as ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Terms are runs of ASCII letters and non-ASCII characters, with A-Z lowercased. A language's vocabulary holds the
    terms with a document frequency of at least ``min_texts``. Each source, and the language as a whole, assigns every
    vocabulary term a ``smoothed_share`` p, which scores floor((p - q)^2 / q) against another share q. All arithmetic
    is exact.

    In 'pair' rows, ``item`` is another source of the same language and ``value`` is the sum over the vocabulary. In
    'term' rows, the items are the ``n_terms`` most overrepresented terms relative to the language. Ranks start at 1
    within each source and part, ordered by descending value, with ties broken by the items' byte order.

    A null text, language or source is treated as an empty string. A source without terms still gets 'pair' rows,
    with value 0 if the language's vocabulary is empty. Duplicate rows are counted each time, other columns are not
    read, and empty input returns no rows. A very long text is processed whole and needs about 20 times its size in
    memory. ``digest_bits`` affects only performance.
    """
    texts = docs.select(
        text_or_empty(lang).alias("lang"),
        text_or_empty(source).alias("source"),
        text_or_empty(text),
    )
    groups = _assign_group_ids(texts)
    terms = DigestedTerms.of(
        join_lookup(texts, groups, ["lang", "source"]), digest_bits
    )
    vocabulary = terms.vocabulary(min_texts)
    term_counts = vocabulary.select(inline("cells"))
    count_histogram = checkpoint(
        term_counts.groupBy("group_no", "count").agg(F.count("*").alias("n_terms"))
    )
    groups = _with_totals(groups, vocabulary, count_histogram)
    results = _compute_pairwise_divergences(vocabulary, count_histogram, groups).union(
        _find_overrepresented_terms(terms, vocabulary, groups, n_terms)
    )
    return join_lookup(
        results, groups.select("group_no", "lang", "source"), ["group_no"]
    ).select(*_RESULT_COLUMNS)
