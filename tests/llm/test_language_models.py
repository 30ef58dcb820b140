import math
from collections import Counter, defaultdict

import pytest

from foldspar.llm.ppm import END, START, PpmModel, fit_ppm
from foldspar.llm.ppm_adaptive import score_adaptively
from foldspar.llm.unigrams import fit_unigrams
from foldspar.operators.joins import BROADCAST_LIMIT_SETTING
from tests.llm.texts import EDGE_CASE_TEXTS, documents, make_prose, tokenize_words

TRAINING_TEXTS = (
    [make_prose(seed, 80) for seed in range(8)] + ["abracadabra"] * 2 + [None]
)
SCORING_ROWS = [
    (None, "Cadabra"),
    (1, "abracadabra"),
    (1, "abracadabra"),
    *enumerate([*EDGE_CASE_TEXTS, make_prose(9, 3_000)], 2),
]


class ReferencePpm:
    """Reference PPM implementation that tracks excluded bytes when escaping to shorter contexts."""

    def __init__(self, texts, order, escape):
        self.order = order
        self.escape = escape
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, symbol in self.steps(text):
                self.count(context, symbol)

    def count(self, context, symbol):
        for start in range(self.order + 1):
            self.followers[context[start:]][symbol] += 1

    def steps(self, text):
        data = START * self.order + (text or "").encode() + END
        return [
            (data[i - self.order : i], data[i]) for i in range(self.order, len(data))
        ]

    def probability(self, context, symbol):
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            if counts := self.followers.get(context[start:]):
                weights = {
                    s: n if self.escape == "C" else 2 * n - 1
                    for s, n in counts.items()
                    if s not in excluded
                }
                total = sum(weights.values()) + len(counts)
                if symbol in weights:
                    return escape_prob * weights[symbol] / total
                escape_prob, excluded = escape_prob * len(
                    counts
                ) / total, excluded | set(counts)
        return escape_prob / (256 - len(excluded))

    def score(self, text):
        return sum(math.log10(self.probability(*step)) for step in self.steps(text))

    def score_while_learning(self, text):
        total = 0.0
        for step in self.steps(text):
            total += math.log10(self.probability(*step))
            self.count(*step)
        return total


@pytest.mark.parametrize(
    ("order", "escape", "broadcast_keys"),
    [(4, "D", 10**6), (6, "C", 1_000), (0, "C", 0)],
)
def test_ppm_code_lengths_match_reference(spark, order, escape, broadcast_keys):
    reference = ReferencePpm(TRAINING_TEXTS, order, escape)
    assert sum(
        reference.probability(b"acadab"[6 - order :], symbol) for symbol in range(256)
    ) == pytest.approx(1)
    model = fit_ppm(
        documents(spark, enumerate(TRAINING_TEXTS)), order=order, escape=escape
    )
    actual = (
        model.score(documents(spark, SCORING_ROWS), broadcast_keys=broadcast_keys)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.doc_id, row.n_bytes) for row in actual] == [
        (doc_id, len((text or "").encode())) for doc_id, text in SCORING_ROWS
    ]
    assert [row.log10_probability for row in actual] == pytest.approx(
        [reference.score(text) for _, text in SCORING_ROWS], 1e-9
    )
    assert actual[1].bits_per_byte == pytest.approx(
        -reference.score("abracadabra") * math.log2(10) / 12
    )


@pytest.mark.parametrize(("order", "escape"), [(4, "D"), (6, "C"), (0, "D")])
def test_adaptive_ppm_code_lengths_match_reference(spark, order, escape):
    rows = [*SCORING_ROWS, (100, make_prose(10, 15_000)), (101, "abracadabra")]
    actual = (
        score_adaptively(documents(spark, rows), order=order, escape=escape)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.doc_id, row.n_bytes) for row in actual] == [
        (doc_id, len((text or "").encode())) for doc_id, text in rows
    ]
    expected = [
        ReferencePpm([], order, escape).score_while_learning(text) for _, text in rows
    ]
    assert [row.log10_probability for row in actual] == pytest.approx(expected, 1e-9)
    assert [row.code_bits for row in actual if not row.n_bytes] == pytest.approx([8, 8])


def test_saved_model_round_trips_and_cannot_be_overwritten(spark, tmp_path):
    model = fit_ppm(
        documents(spark, enumerate(TRAINING_TEXTS)), order=2, fold_case=True
    )
    model.save(str(tmp_path))
    actual = (
        PpmModel.load(spark, str(tmp_path))
        .score(documents(spark, [(1, "CADabra zed")]))
        .first()
    )
    assert actual.log10_probability == pytest.approx(
        ReferencePpm(TRAINING_TEXTS, 2, "D").score("cadabra zed"), 1e-9
    )
    with pytest.raises(FileExistsError):
        model.save(str(tmp_path))


@pytest.mark.parametrize(
    ("broadcast_keys", "broadcast_bytes"), [(10**6, "1000000"), (100, "0")]
)
def test_unigram_scores_match_reference(
    spark, session_setting, broadcast_keys, broadcast_bytes
):
    session_setting(BROADCAST_LIMIT_SETTING, broadcast_bytes)
    counts = Counter(
        token for text in TRAINING_TEXTS for token in [*tokenize_words(text), None]
    )
    model = fit_unigrams(documents(spark, enumerate(TRAINING_TEXTS)))
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    actual = (
        model.score(documents(spark, SCORING_ROWS), broadcast_keys=broadcast_keys)
        .orderBy("doc_id")
        .collect()
    )
    for row, (doc_id, text) in zip(actual, SCORING_ROWS, strict=True):
        token_counts = [counts[token] for token in [*tokenize_words(text), None]]
        score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        assert tuple(row) == (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            pytest.approx(score, 1e-9),
        )


def test_empty_tables(spark):
    empty_docs = documents(spark, [])
    model = fit_ppm(empty_docs)
    assert model.score(
        documents(spark, [(1, "any text")])
    ).first().bits_per_byte == pytest.approx(8)
    assert (
        model.score(empty_docs).collect()
        == fit_unigrams(empty_docs).score(empty_docs).collect()
        == []
    )
    assert score_adaptively(empty_docs).collect() == []
