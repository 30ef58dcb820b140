"""Plans that run each corpus operator on the standard input tables with production settings.

The input directory contains ``<table>.parquet`` for ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn,
role, text). Each plan reads only the tables it needs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    struct,
    xxhash64,
)

from foldspar.functions.columns import fill_null
from foldspar.llm.byte_cnn import fit_byte_cnn
from foldspar.llm.capture_index import CaptureIndex
from foldspar.llm.chat.conversations import format_conversations
from foldspar.llm.decontamination import find_contamination, index_corpus
from foldspar.llm.divergence import audit_sources
from foldspar.llm.frames import word_count
from foldspar.llm.host_rules import apply_host_rules
from foldspar.llm.jaccard import jaccard_join
from foldspar.llm.mixing import plan_mix, round_robin_weights
from foldspar.llm.ppm import fit_ppm
from foldspar.llm.ppm_adaptive import score_adaptively
from foldspar.llm.search.index import build_index
from foldspar.llm.simhash import as_hex, cluster_by_simhash
from foldspar.llm.token_store import write_token_store
from foldspar.llm.toxicity import fit_toxicity
from foldspar.llm.unigrams import fit_unigrams
from foldspar.llm.warc import read_records, write_archives
from foldspar.operators.ordering import sort_with_index
from foldspar.sources import storage

QUALITY_CUTOFF, TOXICITY_CUTOFF = 0.3, 0.5
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_REPEATS = 2
TOKENIZER_NAME, END_ID = "word_bpe_49k.json", 1


def read_input(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read an input table from Parquet."""
    return spark.read.parquet(storage.join(data_dir, f"{table}.parquet"))


def _in_fold(fold: int, n_folds: int) -> Column:
    return fill_null(
        crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold, False
    )


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "labels").filter(~_in_fold(0, 5))


def _select_predictions(
    scored: DataFrame, cutoff: float, *extra_columns: str
) -> DataFrame:
    predicted = (col("score") >= cutoff).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _in_fold(0, 5).alias("held_out"), "score", predicted, *extra_columns
    )


def classify_toxicity(docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity model on 80% of the labels, then score and classify every document."""
    model = fit_toxicity(
        docs, _read_training_labels(docs.sparkSession, data_dir), "toxic"
    )
    return _select_predictions(
        model.score(docs), TOXICITY_CUTOFF, "evidence", "passages"
    )


def search_benchmark(docs: DataFrame, data_dir: str) -> DataFrame:
    """Find all word 10-grams that the documents share with the benchmark."""
    return find_contamination(
        index_corpus(docs), read_input(docs.sparkSession, data_dir, "benchmark")
    )


def plan_word_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 1.5 times the corpus word count, with each source capped at twice its size."""
    return plan_mix(
        docs,
        word_count("text"),
        round_robin_weights(SOURCE_WEIGHTS),
        MIX_SHARE,
        MAX_REPEATS,
    )


def store_and_verify_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store, then read every row back by key and checksum its token ids."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    folder = storage.output_folder(docs.sparkSession, output_dir, "tokens")
    store = write_token_store(docs, folder, tokenizer_file, END_ID, by_word=True)
    keys = sort_with_index(docs.select("doc_id"), [], ["doc_id"], "occurrence")
    return store.fetch(keys, occurrence="occurrence").select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"), "occurrence"
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation as training text, with a loss mask that selects the assistant's messages."""
    return format_conversations(read_input(spark, data_dir, "conversations"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a byte-level PPM model and a unigram baseline, both trained on six of seven folds."""
    docs = read_input(spark, data_dir).select("doc_id", "text")
    train_docs = docs.filter(~_in_fold(2, 7))
    keyed = docs.withColumn(
        "key", struct("doc_id", xxhash64("text").alias("text_hash"))
    )
    unigrams = fit_unigrams(train_docs)
    ppm_scores = (
        fit_ppm(train_docs, fold_case=True)
        .score(keyed, "key")
        .withColumnRenamed("log10_probability", "score")
    )
    scored = unigrams.score(keyed, "key").join(
        ppm_scores.dropDuplicates(["key"]), "key"
    )
    return scored.withColumn("doc_id", col("key.doc_id")).select(
        "doc_id",
        _in_fold(2, 7).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(unigrams.n_tokens).cast("long").alias("train_tokens"),
        col("log10_probability").alias("base_score"),
        "score",
        "bits_per_byte",
    )


def adaptive_code_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's code length under its own adaptive model. Low bits per byte indicate repetitive text."""
    return score_adaptively(read_input(spark, data_dir))


def host_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text metrics and mark each document as kept unless it fails a hard rule or its source mostly fails."""
    return apply_host_rules(read_input(spark, data_dir)).documents.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        col("hard_failed").alias("base_failed"),
        "kept",
        "host_failure_rate",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to indexed WARC archives, then look up each by URL and return its record metadata."""
    pages = read_input(spark, data_dir, "pages")
    folder = storage.output_folder(spark, output_dir, "warc")
    index = CaptureIndex.write(write_archives(pages, folder), folder)
    id_type = pages.schema["page_id"].dataType
    return read_records(index.lookup(pages), folder).select(
        col("page_id").cast(id_type),
        octet_length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        col("refers_to").cast(id_type),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a byte-level CNN trained on 80% of the labels."""
    docs = read_input(spark, data_dir)
    return _select_predictions(
        fit_byte_cnn(docs, _read_training_labels(spark, data_dir), "quality").score(
            docs
        ),
        QUALITY_CUTOFF,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, and count its toxic passages."""
    predictions = classify_toxicity(read_input(spark, data_dir), data_dir)
    return predictions.withColumn("n_passages", size("passages")).drop("passages")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix with round-robin source weights of 5, 2 and 1."""
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_word_mix(read_input(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components, linking pairs with 4-word shingle Jaccard similarity >= 0.85."""
    return jaccard_join(
        read_input(spark, data_dir), shingle_words=4, min_similarity=0.85
    ).components()


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every document's token ids into a keyed binary store, and read each back with its checksum."""
    return store_and_verify_tokens(read_input(spark, data_dir), output_dir)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's contaminated words and matching benchmark items, based on word 10-gram overlap."""
    return search_benchmark(read_input(spark, data_dir), data_dir).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by SimHash of 4-word shingles, transitively linking pairs within Hamming distance 4."""
    groups = cluster_by_simhash(
        read_input(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", as_hex("fingerprint"))


def closest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    index = build_index(read_input(spark, data_dir))
    return index.search(
        read_input(spark, data_dir, "benchmark"), k=10, k1_tenths=8, b_percent=90
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each source's word divergence from other sources in its language, and list its top 200 overused terms."""
    return audit_sources(read_input(spark, data_dir), min_texts=3, n_terms=200)


PLANS = (
    formatted_conversations,
    language_model_scores,
    adaptive_code_lengths,
    host_rule_verdicts,
    archived_pages,
    quality_scores,
    toxicity_scores,
    source_mix,
    similar_document_groups,
    stored_tokens,
    benchmark_contamination,
    fingerprint_groups,
    closest_documents,
    source_divergences,
)
