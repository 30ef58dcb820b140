"""Host-level quality filtering, implemented with built-in Spark expressions only.

Every document is checked against the rules. Each host's failure rate is smoothed towards the mean across hosts,
using a beta prior estimated from all hosts (empirical Bayes). A small host is therefore not rejected for a few bad
documents, while a large host that mostly fails is dropped entirely, including the documents that passed.
"""

import operator
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    avg,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    var_pop,
    when,
)

from foldspar.functions.columns import ColumnLike, evaluate_once, column, fill_null
from foldspar.llm.frames import WORD_PATTERN, text_or_empty
from foldspar.operators.joins import join_lookup
from foldspar.sources.storage import checkpoint

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5
METRIC_NAMES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)

# SQL predicates on the metrics. Failing a hard rule rejects the document; a soft rule only counts against its host.
HARD_RULES = {
    "too_short": "n_words < 10",
    "repetitive": "100 * n_repeat_words > 20 * n_words",
}
SOFT_RULES = {
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
}

# Bounds on the prior's effective sample size, in documents.
MIN_PRIOR_STRENGTH = 2.0
MAX_PRIOR_STRENGTH = 1000.0


class BetaPrior(NamedTuple):
    """Pseudo-counts of failing and passing documents, added to every host's observed counts."""

    failed: float
    passed: float


class HostReport(NamedTuple):
    """Per-document and per-host filter results, with the fitted prior."""

    documents: DataFrame
    hosts: DataFrame
    prior: BetaPrior


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by duplicate n-gram windows, or return null if there are no duplicates.

    Sorting makes duplicates adjacent. Each one counts its words only up to the start of the next duplicate window
    in the text, so overlaps are not counted twice.
    """

    def find_duplicate_positions(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["words"].isin(
                get(sorted_windows, i - 1)["words"], get(sorted_windows, i + 1)["words"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["place"])

    def count_covered_words(positions: Column) -> Column:
        lengths = transform(
            positions,
            lambda pos, i: least(get(positions, i + 1) - pos, lit(REPEAT_WINDOW)),
        )
        return aggregate(lengths, lit(0), lambda acc, n_words: acc + n_words)

    indexed = transform(
        windows, lambda words, pos: struct(words.alias("words"), pos.alias("place"))
    )
    has_duplicates = size(array_distinct(windows)) < size(windows)
    return when(
        has_duplicates,
        evaluate_once(
            evaluate_once(sort_array(indexed), find_duplicate_positions),
            count_covered_words,
        ),
    )


def text_metrics(text: ColumnLike) -> Column:
    """Return a struct with the fields in ``METRIC_NAMES``, all 0 for null or blank text.

    Words are split on ASCII whitespace, and lines without a word are ignored. ``n_dup_lines`` counts lines that
    duplicate an earlier line. ``n_repeat_words`` counts words within a 5-gram that occurs more than once in the text.
    """

    def compute_metrics(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        start_words = F.slice(
            words, 1, greatest(size(words) - REPEAT_WINDOW + 1, lit(0))
        )
        windows = transform(
            start_words,
            lambda word, i: concat_ws(
                " ", word, *[words[i + step] for step in range(1, REPEAT_WINDOW)]
            ),
        )
        values = [
            size(words),
            length(concat_ws("", words)),
            regexp_count(text_or_empty(text), lit(SYMBOL_PATTERN)),
            size(lines) - size(array_distinct(lines)),
            fill_null(evaluate_once(windows, _count_repeated_words), 0),
            size(lines),
        ]
        return struct(
            *[
                value.cast("long").alias(name)
                for name, value in zip(METRIC_NAMES, values)
            ]
        )

    words = regexp_extract_all(text_or_empty(text), lit(WORD_PATTERN), 0)
    lines = F.filter(
        split(text_or_empty(text), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return evaluate_once(
        struct(words.alias("words"), lines.alias("lines")), compute_metrics
    )


def fit_beta_prior(hosts: DataFrame) -> BetaPrior:
    """Fit a beta-binomial prior to the hosts' ``n_failed / n_docs`` by the method of moments.

    Hosts are weighted equally so that large hosts do not dominate the prior. The sampling variance of small hosts
    is subtracted; if no variance remains, the hosts are indistinguishable and the prior gets its maximum strength.
    """
    rate = col("n_failed") / col("n_docs")
    mean, variance, mean_inverse_size = hosts.agg(
        avg(rate), var_pop(rate), avg(1 / col("n_docs"))
    ).first()
    if mean is None:
        return BetaPrior(1.0, 1.0)
    bernoulli_var = mean * (1 - mean)
    excess_var = variance - bernoulli_var * mean_inverse_size
    strength = (
        (bernoulli_var - variance) / excess_var
        if excess_var > 0 and mean_inverse_size < 1
        else MAX_PRIOR_STRENGTH
    )
    strength = min(max(strength, MIN_PRIOR_STRENGTH), MAX_PRIOR_STRENGTH)
    return BetaPrior(mean * strength, (1 - mean) * strength)


def apply_host_rules(
    docs: DataFrame,
    host: ColumnLike = "source",
    id_column: str = "doc_id",
    text: ColumnLike = "text",
    max_failure_rate: float = 0.5,
    hard_rules: Mapping[str, str] = HARD_RULES,
    soft_rules: Mapping[str, str] = SOFT_RULES,
) -> HostReport:
    """Evaluate the quality rules per row and per host. For web pages, pass ``urls.extract_host("url")`` as the host.

    ``documents`` has one row per input row: the id, ``host``, the metrics, ``hard_failed``, ``host_failure_rate``,
    ``host_kept`` and ``kept``. A host is kept if its smoothed failure rate is at most ``max_failure_rate``. A document
    is kept if its host is kept and it fails no hard rule. ``hosts`` also has a failure count for each rule.

    Null text is treated as empty. Rows with a null host get a null rate and are filtered by the hard rules alone.
    Duplicate rows are each counted, ids are passed through, other columns are ignored, and empty input gives empty
    results.
    """

    def fails_any(rules: Mapping[str, str]) -> Column:
        return reduce(operator.or_, map(expr, rules.values()), lit(False))

    metrics = docs.select(
        column(id_column).alias("id"),
        column(host).alias("host"),
        text_metrics(text).alias("of"),
    )
    metrics = checkpoint(metrics).select("id", "host", "of.*")
    rules = {**hard_rules, **soft_rules}
    counts = [count_if(expr(rule)).alias(f"n_{name}") for name, rule in rules.items()]
    by_host = metrics.filter("host IS NOT NULL").groupBy("host")
    hosts = checkpoint(
        by_host.agg(
            count("*").alias("n_docs"),
            count_if(fails_any(rules)).alias("n_failed"),
            *counts,
        )
    )

    prior = fit_beta_prior(hosts)
    host_kept = fill_null(col("host_failure_rate") <= max_failure_rate, True)
    hosts = hosts.withColumn(
        "host_failure_rate",
        (col("n_failed") + prior.failed) / (col("n_docs") + sum(prior)),
    )
    documents = join_lookup(
        metrics, hosts.select("host", "host_failure_rate"), ["host"]
    ).select(
        col("id").alias(id_column),
        "host",
        *METRIC_NAMES,
        fails_any(hard_rules).alias("hard_failed"),
        "host_failure_rate",
        host_kept.alias("host_kept"),
        (host_kept & ~fails_any(hard_rules)).alias("kept"),
    )
    return HostReport(documents, hosts.withColumn("host_kept", host_kept), prior)
