from collections import Counter

import pytest

from foldspar.llm import sql
from foldspar.llm.divergence import audit_sources
from foldspar.llm.term_digests import DigestedTerms
from foldspar.llm.words import ASCII_NON_LETTERS
from foldspar.operators.joins import BROADCAST_LIMIT_SETTING
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    make_prose,
    table,
    with_clashing_columns,
    tokenize_words,
)


def reference_audit(rows, min_doc_freq, n_terms):
    """Compute the expected report from each source's dense distribution over the vocabulary."""
    docs = [
        (lang or "", source or "", tokenize_words(text, f"[^{ASCII_NON_LETTERS}]+"))
        for lang, source, text in rows
    ]
    report = []
    for lang in {lang for lang, _, _ in docs}:
        lang_docs = [
            (source, words) for doc_lang, source, words in docs if doc_lang == lang
        ]
        vocabulary = [
            term
            for term, n in Counter(
                term for _, words in lang_docs for term in set(words)
            ).items()
            if n >= min_doc_freq
        ]
        counts = {
            name: Counter(
                term for source, words in lang_docs if source == name for term in words
            )
            for name, _ in lang_docs
        }
        shares = {
            source: compute_term_shares(term_counts, vocabulary)
            for source, term_counts in counts.items()
        }
        lang_shares = compute_term_shares(sum(counts.values(), Counter()), vocabulary)
        for source, p in shares.items():
            divergences = {
                name: sum((p[t] - q[t]) ** 2 // q[t] for t in vocabulary)
                for name, q in shares.items()
            }
            del divergences[source]
            term_scores = {
                t: (p[t] - lang_shares[t]) ** 2 // lang_shares[t]
                for t in vocabulary
                if counts[source][t] and p[t] > lang_shares[t]
            }
            for part, values, limit in (
                ("pair", divergences, None),
                ("term", term_scores, n_terms),
            ):
                ranked = sorted(
                    values.items(), key=lambda entry: (-entry[1], entry[0].encode())
                )[:limit]
                report += [
                    (lang, source, part, *entry, rank)
                    for rank, entry in enumerate(ranked, 1)
                ]
    return sorted_rows(report)


def compute_term_shares(counts, vocabulary):
    total = sum(counts[term] + 1 for term in vocabulary)
    return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocabulary}


def make_source_df(spark, rows):
    return with_clashing_columns(
        table(spark, rows, "lang string, source string, text string")
    )


@pytest.mark.parametrize(
    ("digest_bits", "limit"), [(64, "1000000"), (3, "1000000"), (7, "0")]
)
def test_audit_matches_reference_with_edge_cases_and_hash_collisions(
    spark, session_setting, digest_bits, limit
):
    session_setting(BROADCAST_LIMIT_SETTING, limit)
    rows = [
        ("xx", "hot" if seed % 2 else f"s{seed % 5}", make_prose(seed, 60, 300))
        for seed in range(60)
    ]
    rows += [
        (lang, source, text)
        for text in EDGE_CASE_TEXTS
        for lang, source in ((None, None), ("", ""), (None, "é"))
    ]
    # Synthetic cases: many tied terms that sort differently in UTF-8 and UTF-16, and sources with no vocabulary terms.
    rows += [("xx", "tied", "z y 😀 ～ q r s t u v9w")] * 3 + [
        ("xx", "silent", None),
        ("xx", "s0", make_prose(0, 50_000)),
    ]
    rows += [
        ("bare", "a", "once"),
        ("bare", "b", "1 2 3"),
        *[("alone", "a", "same words")] * 3,
    ]
    result_df = audit_sources(
        make_source_df(spark, rows), n_terms=10, digest_bits=digest_bits
    )
    assert sorted_rows(result_df.collect()) == reference_audit(rows, 3, 10)


def test_colliding_terms_get_distinct_keys_and_counts_have_no_string_columns(spark):
    text = make_prose(0, 500)
    terms = DigestedTerms.of(
        table(spark, [(0, 0, text)], "lang_no long, group_no long, text string"),
        digest_bits=2,
    )
    vocabulary = terms.vocabulary(min_texts=1)
    assert (
        "string"
        not in terms.tallies.schema.simpleString() + vocabulary.schema.simpleString()
    )
    assert vocabulary.select("digest").distinct().count() == 4
    decoded_df = terms.spell(vocabulary).select("term", "lang_count")
    assert sorted(decoded_df.collect()) == sorted(Counter(text.split()).items())


def test_empty_table_returns_empty_report(spark):
    assert audit_sources(make_source_df(spark, [])).collect() == []
