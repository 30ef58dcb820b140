import random
import re
from collections import Counter

import numpy as np
import pytest

from foldspar.llm.host_rules import METRIC_NAMES, apply_host_rules, fit_beta_prior
from foldspar.llm.urls import extract_host
from foldspar.operators.joins import BROADCAST_LIMIT_SETTING
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    make_prose,
    table,
    with_clashing_columns,
    tokenize_words,
)

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"


def reference_metrics(text):
    words = tokenize_words(text, fold_case=False)
    lines = [line for line in (text or "").split("\n") if tokenize_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
    )


def test_metrics_match_reference(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b ", "A\n", "# ", " \n"], k=size))
        for size in range(0, 200, 3)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a a a a a a",
        make_prose(0, 100_000, n_kinds=30),
    ]
    rows = [(i // 2 or None, None, text) for i, text in enumerate([*texts, texts[5]])]
    result_df = apply_host_rules(
        with_clashing_columns(table(spark, rows, DOCUMENTS_SCHEMA))
    ).documents
    expected = [(doc_id, *reference_metrics(text)) for doc_id, _, text in rows]
    assert sorted_rows(
        result_df.select("doc_id", *METRIC_NAMES).collect()
    ) == sorted_rows(expected)
    assert result_df.filter(
        "kept = hard_failed OR host_failure_rate IS NOT NULL"
    ).isEmpty()


@pytest.mark.parametrize("broadcast_bytes", ["1000000", "0"])
def test_drops_large_host_but_keeps_small_host_with_same_failure_rate(
    spark, session_setting, broadcast_bytes
):
    session_setting(BROADCAST_LIMIT_SETTING, broadcast_bytes)
    hosts = {"farm": (40, 20), "unlucky": (2, 1)} | {
        f"good{i}": (i % 3, 15) for i in range(30)
    }
    pages = [
        (
            f"https://www.{host}.example/{i}",
            "buy now" if i < n_bad else make_prose(i, 40),
        )
        for host, (n_bad, n_good) in hosts.items()
        for i in range(n_bad + n_good)
    ]
    report = apply_host_rules(
        table(
            spark,
            [(doc_id, *page) for doc_id, page in enumerate(pages)],
            DOCUMENTS_SCHEMA,
        ),
        extract_host("source"),
    )
    retained_counts = Counter(
        row.host for row in report.documents.filter("kept").collect()
    )
    assert retained_counts == {
        f"{host}.example": n_good
        for host, (_, n_good) in hosts.items()
        if host != "farm"
    }
    [rejected_host] = report.hosts.filter("NOT host_kept").collect()
    assert rejected_host.n_too_short == 40
    assert rejected_host.host_failure_rate == pytest.approx(
        (40 + report.prior.failed) / (60 + sum(report.prior))
    )


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 8_000)
    failures = rng.binomial(sizes, rng.beta(3, 12, len(sizes)))
    hosts = table(
        spark, zip(sizes.tolist(), failures.tolist()), "n_docs long, n_failed long"
    )
    assert fit_beta_prior(hosts) == pytest.approx((3, 12), rel=0.1)


def test_empty_table(spark):
    report = apply_host_rules(table(spark, [], DOCUMENTS_SCHEMA))
    assert report.documents.collect() == report.hosts.collect() == []
