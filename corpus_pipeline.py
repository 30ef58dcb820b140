"""Corpus pipeline: toxicity filtering, near-deduplication, benchmark decontamination, source mixing and tokenization.

Each stage takes the Spark session, the previous stage's output and the input directory. All stages except the last
preserve the input columns. The three filters operate on ``doc_id``, so rows with the same ID are kept or dropped
together. Null and empty texts pass every filter, and an empty input produces an empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from foldspar.llm import plans
from foldspar.llm.frames import drop_ids, deduplicate_by_id
from foldspar.llm.jaccard import jaccard_join
from foldspar.llm.mixing import apply_mix_plan
from foldspar.sources import storage
from foldspar.sources.fingerprints import files_fingerprint, fingerprint

INPUT_TABLES = ("documents", "labels", "benchmark")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic."""
    return drop_ids(
        docs,
        "doc_id",
        plans.classify_toxicity(docs, sf_dir).filter("predicted = 1").select("doc_id"),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest ID, per connected component at Jaccard similarity >= 0.8 on 5-word shingles."""
    components = jaccard_join(docs, shingle_words=5, min_similarity=0.8).components()
    return deduplicate_by_id(
        drop_ids(
            docs, "doc_id", components.filter("doc_id != component_id").select("doc_id")
        ),
        "doc_id",
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop entire documents that overlap the benchmark, since the text around a question may contain its answer."""
    return drop_ids(
        docs,
        "doc_id",
        plans.search_benchmark(docs, sf_dir).filter("n_hit > 0").select("doc_id"),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Repeated documents keep their ID."""
    return apply_mix_plan(docs, plans.plan_word_mix(docs))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all rows to a token store, then read it back and return each row's location and checksum."""
    return plans.store_and_verify_tokens(docs, output_dir)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_ids", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet.

    Given the output directory of an interrupted run, the pipeline resumes after the last completed stage. If any
    input file has changed, all stages are recomputed. The token store is the ``store-...`` directory that contains
    ``store.json`` and has the same fingerprint in its name as the returned table.
    """
    run_dir = storage.output_folder(spark, output_dir, "corpus", resume=True)
    docs = plans.read_input(spark, sf_dir)
    input_fingerprint = files_fingerprint(
        spark, *[storage.join(sf_dir, f"{table}.parquet") for table in INPUT_TABLES]
    )
    for name, stage in STAGES:
        input_fingerprint = fingerprint(input_fingerprint, name)
        options = (
            {
                "output_dir": storage.new_attempt_path(
                    run_dir, f"store-{input_fingerprint}"
                )
            }
            if stage is write_tokens
            else {}
        )
        build = partial(stage, spark, docs, sf_dir, **options)
        docs = storage.materialize(
            spark, storage.join(run_dir, name), build, input_fingerprint
        )
    return docs
