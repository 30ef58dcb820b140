import numpy as np

from foldspar.models.language import count_ngrams, sentence_perplexity


def test_ngram_counts_match_manual_calculation(spark):
    sentences = spark.createDataFrame(
        [(["a", "a", "a"],), ([],), (None,)], "words array<string>"
    )
    assert sorted(count_ngrams(sentences, "words", 3).collect()) == [
        ("</s>", 1, 2, 2 / 5),
        ("<s> </s>", 2, 1, 1 / 2),
        ("<s> a", 2, 1, 1 / 2),
        ("<s> a a", 3, 1, 1),
        ("a", 1, 3, 3 / 5),
        ("a </s>", 2, 1, 1 / 3),
        ("a a", 2, 2, 2 / 3),
        ("a a </s>", 3, 1, 1 / 2),
        ("a a a", 3, 1, 1 / 2),
    ]


def test_backoff_perplexity_matches_manual_calculation(spark):
    ngrams = {
        "<s>": (-99, -0.5),
        "</s>": (-1, 0),
        "<unk>": (-3, 0),
        "a": (-2, -0.25),
        "<s> a": (-0.1, -4),
    }
    ngrams |= {"a a": (-0.7, -0.01), "a a a": (-0.2, 0)}
    rows = [
        (ngram, float(score), float(backoff))
        for ngram, (score, backoff) in ngrams.items()
    ]
    model = spark.createDataFrame(rows, ["ngram", "log10_prob", "log10_backoff"])
    sentence_rows = [(1, []), (2, ["a", "a", "a"]), (3, ["b", "</s>"])]
    sentences = spark.createDataFrame(sentence_rows, "id int, words array<string>")
    scores = [
        -0.5 - 1,
        -0.1 + (-4 - 0.7) - 0.2 + (-0.01 - 0.25 - 1),
        (-0.5 - 3) - 3 - 1,
    ]
    expected = [
        (key, n_words, n_unknown, score, 10 ** (-score / (n_words + 1)))
        for key, n_words, n_unknown, score in zip(
            [1, 2, 3], [0, 3, 2], [0, 0, 2], scores
        )
    ]
    np.testing.assert_allclose(
        sorted(sentence_perplexity(sentences, "id", "words", model, 3).collect()),
        expected,
    )
