"""Transcript n-gram counts and perplexity evaluation for a decoder's language model."""

from pyspark.sql import DataFrame, SparkSession

from foldspar.functions.strings import normalize_ascii, words
from foldspar.models.language import count_ngrams, sentence_perplexity
from foldspar.sources.schemas import LANGUAGE_MODEL
from foldspar.sources.tables import read_corpus, read_table

NGRAM_ORDER = 3


def _read_transcript_words(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    clips = read_corpus(spark, data_dir, split).filter("sentence IS NOT NULL")
    return clips.select("clip_path", words(normalize_ascii("sentence")).alias("words"))


def speech_word_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and conditional probabilities of word n-grams (n = 1 to 3) in the training transcripts."""
    return count_ngrams(
        _read_transcript_words(spark, data_dir, "train"), "words", NGRAM_ORDER
    )


def speech_transcript_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each validation transcript's log probability and perplexity under the supplied back-off model."""
    model = read_table(spark, data_dir, LANGUAGE_MODEL)
    return sentence_perplexity(
        _read_transcript_words(spark, data_dir, "validation"),
        "clip_path",
        "words",
        model,
        NGRAM_ORDER,
    )


PLANS = [speech_word_ngrams, speech_transcript_perplexity]
