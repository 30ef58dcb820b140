"""An inverted index stored as a table of shards, with exact top-k search across all shards."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    desc,
    explode,
    struct,
)

from foldspar.functions.columns import ColumnLike, fill_null
from foldspar.llm.batches import (
    Batches,
    wrap_bytes,
    flatten_bytes,
    to_list_array,
    map_batches,
    slice_text_batches,
)
from foldspar.llm.frames import select_id_and_text, top_k_per_group, column_type_ddl
from foldspar.llm.postings import SHARD_BYTES, build_postings, iter_text_shards
from foldspar.llm.search.blocks import (
    BLOCK_POSTINGS,
    PostingBlocks,
    decode_varints,
    encode_varints,
)
from foldspar.llm.search.bm25 import Bm25
from foldspar.llm.search.max_score import TopKHeap, ShardSearcher
from foldspar.llm.words import ASCII_NON_ALPHANUMERIC, split_words
from foldspar.operators.joins import join_lookup, estimate_table_bytes
from foldspar.sources import storage
from foldspar.sources.task_files import stream_table

# Each shard row is megabytes in size, so Parquet's writer and reader must not buffer the usual thousands of rows.
_SINGLE_ROW_GROUP_OPTIONS = {
    "parquet.block.row.count.limit": 1,
    "parquet.enable.dictionary": False,
}
_TERMS_PER_BATCH = 1 << 20
_SHARED_FILE_BYTES = 256 << 20


def _decode_term_dictionary(terms: pa.BinaryScalar) -> pa.Array:
    """Return a shard's terms indexed by term id. They are stored as one binary value of space-terminated terms."""
    return pc.split_pattern(terms, b" ").values[:-1]


def _count_doc_frequencies(terms_uri: str, batches: Batches) -> Iterator[dict]:
    """Yield each shard's document frequencies for the query terms saved at ``terms_uri``."""
    for batch in batches:
        for terms, doc_freqs in zip(batch["terms"], batch["n_holding"]):
            dictionary = _decode_term_dictionary(terms)
            counts = decode_varints(np.frombuffer(doc_freqs.as_buffer(), np.uint8))
            for query_terms in stream_table(terms_uri, _TERMS_PER_BATCH):
                term_ids = pc.indices_nonzero(
                    pc.is_in(dictionary, query_terms["term"])
                ).to_numpy()
                yield {"term": dictionary.take(term_ids), "n_holding": counts[term_ids]}


def _lookup_query_terms(
    queries: pa.RecordBatch, dictionary: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, yield the ids and weights of its terms that are in the shard's dictionary."""
    term_ids = (
        pc.index_in(queries["terms"].values, dictionary)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    weights = queries["weights"].values.to_numpy()
    for start, end in pairwise(queries["terms"].offsets.to_pylist()):
        matched = start + np.flatnonzero(term_ids[start:end] >= 0)
        yield term_ids[matched], weights[matched]


def _search_shards(
    queries_uri: str, scoring: Bm25, k: int, batches: Batches
) -> Iterator[dict]:
    """Run the saved queries against each shard, and yield the hits that enter each query's top-k heap."""
    heaps = defaultdict(partial(TopKHeap, k))
    for batch in batches:
        for ids, terms, blocks in zip(batch["ids"], batch["terms"], batch["blocks"]):
            searcher, dictionary = ShardSearcher(
                PostingBlocks.from_bytes(blocks.as_py()), scoring
            ), _decode_term_dictionary(terms)
            heap_iter = (heaps[query_index] for query_index in count())
            for queries in stream_table(queries_uri):
                hits = [
                    searcher.search(*query, next(heap_iter))
                    for query in _lookup_query_terms(queries, dictionary)
                ]
                query_indices = np.repeat(
                    np.arange(len(hits)), [len(docs) for docs, _ in hits]
                )
                docs, scores = map(np.concatenate, zip(*hits))
                yield {
                    "query": queries["query"].take(query_indices),
                    "id": ids.values.take(docs),
                    "score": scores,
                }


@dataclass(frozen=True)
class SearchIndex:
    """Each row of ``shards`` indexes a set of whole documents. The union of two such tables indexes both corpora."""

    shards: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, *folders: str) -> "SearchIndex":
        """Load one or more indexes written by ``build_index`` as a single index."""
        return cls(spark.read.parquet(*folders))

    def search(
        self,
        queries: DataFrame,
        query_id: str = "item_id",
        text: ColumnLike = "text",
        *,
        k: int = 10,
        k1_tenths: int = 12,
        b_percent: int = 75,
    ) -> DataFrame:
        """Return each query's top ``k`` documents by BM25: ``query_id``, 1-based ``rank``, ``doc_id`` and ``score``.

        Results match exhaustive scoring. Only positive scores are returned, and ties are broken by ascending id,
        nulls last. Query terms are deduplicated. Rows that share a query id, including null, are merged into one
        query. A query that is null, empty or has no indexed terms returns no rows, as does any query against an
        empty index. Other columns are not read. Queries may be of any number and length: they are saved to the shared
        folder and streamed for each shard, never collected to the driver.
        """
        if k < 1 or k1_tenths < 0 or not 0 <= b_percent <= 100:
            raise ValueError(
                "k must be positive, k1_tenths not negative, and b_percent between 0 and 100"
            )
        shards = self.shards.filter("n_texts > 0")
        n_texts, n_terms = shards.agg(
            fill_null(F.sum("n_texts"), 0), fill_null(F.sum("n_terms"), 0)
        ).first()
        scoring = Bm25(n_texts, n_terms, k1_tenths, b_percent)
        query_terms = _extract_query_terms(queries, query_id, text)
        id_type = shards.schema["ids"].dataType.elementType.simpleString()
        shard_hits = map_batches(
            shards.select("ids", "terms", "blocks"),
            partial(
                _search_shards,
                _save_shared_table(_weight_query_terms(query_terms, shards, scoring)),
                scoring,
                k,
            ),
            f"query {column_type_ddl(query_terms, 'query')}, id {id_type}, score long",
        )
        top_hits = top_k_per_group(
            shard_hits, ["query"], [desc("score"), asc_nulls_last("id")], k
        )
        return top_hits.select(
            col("query").alias(query_id), "rank", col("id").alias("doc_id"), "score"
        )


def _save_shared_table(df: DataFrame) -> str:
    """Write ``df`` to shared storage for tasks to stream, in as few files as its size allows, and return its URI."""
    folder = storage.output_folder(df.sparkSession, None, "queries")
    checkpointed = storage.checkpoint(df)
    checkpointed.coalesce(
        1 + estimate_table_bytes(checkpointed) // _SHARED_FILE_BYTES
    ).write.parquet(folder)
    return storage.qualify_path(df.sparkSession, folder)


def _extract_query_terms(
    queries: DataFrame, query_id: str, text: ColumnLike
) -> DataFrame:
    def tokenize_batches(batches: Batches) -> Iterator[dict]:
        for batch in slice_text_batches(batches):
            words = split_words(batch["text"], ASCII_NON_ALPHANUMERIC)
            yield {
                "query": batch["id"],
                "terms": to_list_array(words.strings().cast(pa.binary()), words.bounds),
            }

    texts = select_id_and_text(queries, query_id, text)
    tokenized = map_batches(
        texts,
        tokenize_batches,
        f"query {column_type_ddl(texts, 'id')}, terms array<binary>",
    )
    return storage.checkpoint(
        tokenized.select("query", explode("terms").alias("term")).distinct()
    )


def _weight_query_terms(
    query_terms: DataFrame, shards: DataFrame, scoring: Bm25
) -> DataFrame:
    """Return each ``query`` with its ``terms`` and their corpus-wide IDF ``weights``, keeping only positive weights."""
    count_doc_freqs = partial(
        _count_doc_frequencies,
        _save_shared_table(query_terms.select("term").distinct()),
    )
    doc_freqs = map_batches(
        shards.select("terms", "n_holding"),
        count_doc_freqs,
        "term binary, n_holding long",
    )
    weights = doc_freqs.groupBy("term").agg(
        scoring.weight(F.sum("n_holding")).alias("weight")
    )
    return (
        join_lookup(query_terms, weights, ["term"])
        .filter("weight > 0")
        .groupBy("query")
        .agg(collect_list(struct("term", "weight")).alias("listed"))
        .selectExpr("query", "listed.term AS terms", "listed.weight AS weights")
    )


def build_index(
    docs: DataFrame,
    folder: str | None = None,
    id_column: str = "doc_id",
    text: ColumnLike = "text",
    *,
    shard_bytes: int = SHARD_BYTES,
    block_postings: int = BLOCK_POSTINGS,
) -> SearchIndex:
    """Index every term of every document, in one pass and without a shuffle, into ``folder`` or the shared folder.

    Text is ASCII-lowercased and split on ASCII non-alphanumeric characters. Null or empty text has no terms and does
    not count towards the corpus size. Duplicate rows are indexed as separate documents, and may each be returned.
    Other columns are not read, and empty input produces an empty index. A very long text forms its own shard, which
    takes about twenty times its size in memory to build. ``shard_bytes`` and ``block_postings`` affect only
    performance.
    """

    def build_shards(batches: Batches) -> Iterator[dict]:
        for unsorted in iter_text_shards(batches, shard_bytes):
            # Sort by id so that ties within a shard can be broken by document index.
            shard = unsorted.sort_by("id")
            postings = build_postings(shard, ASCII_NON_ALPHANUMERIC)
            yield {
                "n_texts": [np.count_nonzero(postings.lengths)],
                "n_terms": [postings.lengths.sum()],
                "ids": to_list_array(
                    shard["id"].combine_chunks(), np.array([0, len(shard)])
                ),
                "terms": [
                    flatten_bytes(wrap_bytes(postings.terms, b"", b" "))[0].tobytes()
                ],
                "n_holding": [
                    encode_varints(np.bincount(postings.term_numbers))[0].tobytes()
                ],
                "blocks": [PostingBlocks.of(postings, block_postings).to_bytes()],
            }

    spark = docs.sparkSession
    texts = select_id_and_text(docs, id_column, text)
    id_type = column_type_ddl(docs, id_column)
    folder = storage.output_folder(spark, folder, "search-index")
    ddl = f"n_texts long, n_terms long, ids array<{id_type}>, terms binary, n_holding binary, blocks binary"
    map_batches(texts, build_shards, ddl).write.options(
        **_SINGLE_ROW_GROUP_OPTIONS
    ).parquet(folder, mode="append")
    return SearchIndex.load(spark, folder)
