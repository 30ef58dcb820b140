"""Detect and remove benchmark text in a training corpus, using one FM-index per shard.

The corpus is indexed and searched within its existing partitions, without a shuffle, while the benchmark is streamed
from shared storage. The index is a regular table with one row per shard, so it can be saved once and reused for new
benchmarks. Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased; they are compared by
value, not by hash.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    concat_ws,
    exists,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from foldspar.functions.columns import ColumnLike, column, fill_null, quote_identifier
from foldspar.llm.batches import (
    Batches,
    lengths_to_offsets,
    to_list_array,
    map_batches,
    concat_ranges,
    slice_text_batches,
)
from foldspar.llm.benchmark_blocks import BenchmarkBlock, save_blocks, stream_blocks
from foldspar.llm.bits import RankBitVector
from foldspar.llm.fm_index import FmIndex
from foldspar.llm.frames import select_id_and_text, text_or_empty
from foldspar.llm.words import ASCII_NON_ALPHANUMERIC, split_words
from foldspar.operators.joins import join_lookup

SHARD_BYTES = 4 << 20
BENCHMARK_BLOCK_BYTES = 4 << 20

# Shard symbols. The first two are sentinels that never occur in a phrase, so matches cannot cross document boundaries.
_END_OF_SHARD = 0
_END_OF_DOCUMENT = 1
_FIRST_WORD = 2


def index_corpus(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: ColumnLike = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Build an index with one row (documents, vocabulary and FM-index) per shard of about ``shard_bytes`` of text.

    Each shard is searched for the entire benchmark, so larger shards are faster on large benchmarks but use more
    memory. Other columns are ignored, and empty input produces no shards. Documents are never split: a very long
    text enlarges its shard, and task memory grows proportionally.
    """

    def build_shards(batches: Batches) -> Iterator[dict]:
        for batch in slice_text_batches(batches, shard_bytes):
            words = split_words(batch["text"], ASCII_NON_ALPHANUMERIC)
            encoded = words.strings().dictionary_encode()
            symbols = np.insert(
                encoded.indices.to_numpy() + _FIRST_WORD,
                words.bounds[1:],
                _END_OF_DOCUMENT,
            )
            index = FmIndex.build(np.append(symbols, _END_OF_SHARD))
            array_cols = {
                "ids": batch["id"],
                "text_hashes": batch["text_hash"],
                "n_words": np.diff(words.bounds),
                "vocabulary": encoded.dictionary,
            }
            yield {
                name: to_list_array(values, np.array([0, len(values)]))
                for name, values in array_cols.items()
            } | {
                "levels": [[level.packed for level in index.levels]],
                "is_sampled": [index.is_sampled.packed],
                "samples": [index.samples.tobytes()],
            }

    texts = select_id_and_text(docs, id_column, text).withColumn(
        "text_hash", xxhash64("text")
    )
    ddl = (
        f"ids array<{texts.schema['id'].dataType.simpleString()}>, text_hashes array<long>, n_words array<long>, "
        "vocabulary array<binary>, levels array<binary>, is_sampled binary, samples binary"
    )
    return map_batches(texts, build_shards, ddl)


class _ContaminationSearcher:
    """Searches one index shard and accumulates matches across benchmark blocks."""

    def __init__(self, shard: pa.StructScalar) -> None:
        self._shard = shard
        self._bounds = lengths_to_offsets(shard["n_words"].values.to_numpy() + 1)
        self._index = FmIndex(
            self._bounds[-1] + 1,
            [RankBitVector(level) for level in shard["levels"].as_py()],
            RankBitVector(shard["is_sampled"].as_py()),
            np.frombuffer(shard["samples"].as_py(), "<u4"),
        )
        self._is_hit = np.zeros(self._index.length, bool)
        self._rows = [np.empty(0, np.int64)]
        self._item_ids = [pa.array([], pa.string())]

    def search(self, block: BenchmarkBlock) -> None:
        index = self._index
        word_ids = pc.index_in(
            block.vocabulary,
            self._shard["vocabulary"].values.cast(block.vocabulary.type),
        )
        symbols = pc.add(word_ids, _FIRST_WORD).fill_null(-1).to_numpy()[block.words]
        starts, ends = index.search(
            symbols, block.cores["start"], block.cores["length"]
        )
        if not (core_matched := starts < ends).any():
            return

        # Windows are distinct, so the total matches for each window length are bounded by the shard's word count.
        windows, window_items = block.windows_around(core_matched)
        starts, ends = index.search(symbols, windows["start"], windows["length"])
        window_ids = np.repeat(np.arange(len(windows)), ends - starts)
        positions = index.locate(concat_ranges(starts, ends - starts))
        lengths = windows["length"][window_ids]
        for offset in range(lengths.max(initial=0)):
            self._is_hit[positions[lengths > offset] + offset] = True

        hits = pd.DataFrame(
            {
                "row": np.searchsorted(self._bounds, positions, "right") - 1,
                "window": window_ids,
            }
        )
        pairs = (
            hits.drop_duplicates()
            .merge(window_items)[["row", "item"]]
            .drop_duplicates()
        )
        self._rows.append(pairs["row"].to_numpy())
        self._item_ids.append(block.item_ids.take(pairs["item"].to_numpy()))

    def documents(self) -> dict:
        """Return each document's matched word spans (``starts`` and ``ends``) and matching ``item_ids``."""
        doc_offsets = self._bounds
        rows = np.concatenate(self._rows)
        spans = np.flatnonzero(np.diff(self._is_hit, prepend=False)).reshape(-1, 2)
        span_offsets = np.searchsorted(spans[:, 0], doc_offsets)
        spans -= np.repeat(doc_offsets[:-1], np.diff(span_offsets))[:, None]
        item_ids = pa.concat_arrays(self._item_ids).take(np.argsort(rows))
        return {
            "id": self._shard["ids"].values,
            "text_hash": self._shard["text_hashes"].values,
            "n_words": self._shard["n_words"].values,
            "starts": to_list_array(spans[:, 0], span_offsets),
            "ends": to_list_array(spans[:, 1], span_offsets),
            "item_ids": to_list_array(
                item_ids,
                lengths_to_offsets(np.bincount(rows, minlength=len(doc_offsets) - 1)),
            ),
        }


def find_contamination(
    index: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    id_column: str = "doc_id",
    item_id: str = "item_id",
    item_text: ColumnLike = "text",
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Search an indexed corpus for every sliding window of ``window_words`` words in each benchmark item.

    Returns one row per indexed document: the id, ``text_hash``, ``n_words``, ``n_hit``, the merged ``spans`` of
    matched words (zero-based ``start``, exclusive ``end``) and the sorted matching ``item_ids`` as strings.

    An item shorter than the window forms a single window. Null and blank texts have no words in either input. Items
    with the same id count as one, and a null item id becomes the empty string. Document ids are only passed through.
    An empty benchmark produces no matches. The benchmark can be any size: it is never collected to the driver, and a
    task holds one block of about ``block_bytes`` at a time, reading each block once per Arrow batch of shards.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    items = benchmark.select(
        fill_null(column(item_id).cast("string"), "").alias("id"),
        text_or_empty(item_text),
    )
    blocks = save_blocks(items, window_words, block_bytes)

    def search_shards(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            searchers = [
                _ContaminationSearcher(shard) for shard in batch.to_struct_array()
            ]
            for block in stream_blocks(blocks):
                for searcher in searchers:
                    searcher.search(block)
            yield from (searcher.documents() for searcher in searchers)

    ddl = (
        f"id {index.schema['ids'].dataType.elementType.simpleString()}, text_hash long, n_words long, "
        "starts array<long>, ends array<long>, item_ids array<string>"
    )
    spans = zip_with(
        "starts",
        "ends",
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    n_hit = aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )
    return map_batches(index, search_shards, ddl).select(
        col("id").alias(id_column),
        "text_hash",
        "n_words",
        n_hit.alias("n_hit"),
        spans.alias("spans"),
        sort_array(array_distinct("item_ids")).alias("item_ids"),
    )


def remove_spans(
    docs: DataFrame, matches: DataFrame, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove the words matched by ``find_contamination`` from each text, along with their leading separators.

    All rows and columns are preserved. Texts without a match, including nulls, are unchanged.
    """
    keyed_docs = docs.select(
        column(id_column).alias("id"),
        xxhash64(text_or_empty(text)).alias("text_hash"),
        struct("*").alias("row"),
    )
    contaminated = (
        matches.where("n_hit > 0")
        .select(column(id_column).alias("id"), "text_hash", "spans")
        .distinct()
    )
    original = col("row")[text]
    tokens = regexp_extract_all(
        original, lit(f"[{ASCII_NON_ALPHANUMERIC}]*[^{ASCII_NON_ALPHANUMERIC}]*"), 0
    )
    clean_tokens = F.filter(
        tokens,
        lambda _, i: ~exists(
            "spans", lambda span: (span["start"] <= i) & (i < span["end"])
        ),
    )
    clean_text = when(col("spans").isNull(), original).otherwise(
        concat_ws("", clean_tokens)
    )
    joined = join_lookup(keyed_docs, contaminated, ["id", "text_hash"])
    return joined.select(
        col("row").withField(quote_identifier(text), clean_text).alias("row")
    ).select("row.*")
