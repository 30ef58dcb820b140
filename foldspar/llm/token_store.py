"""Token ids in raw binary shards, with constant-time access by document key.

A store is a directory containing:

- ``shards/*.bin``: raw little-endian token ids in ascending key order, with the end token after each document.
- ``shard_list``: a table of the shards and their offsets in the global token stream.
- ``index/*.mph``: one file per hash bucket of keys. It holds the byte length of a minimal perfect hash function, the
  function, and one ``INDEX_ENTRY_DTYPE`` entry per slot. Keys are not stored; a 64-bit fingerprint rejects absent keys.
- ``index_list``: a table of the index files.
- ``store.json``: type and count metadata. It is written last, so it also serves as the commit marker.

A lookup hashes the key to its bucket, evaluates the perfect hash, and reads one index entry and one range of a shard.
"""

import math
from collections.abc import Iterator
from itertools import batched, chain, groupby
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    floor,
    lit,
    make_valid_utf8,
    pmod,
    spark_partition_id,
    xxhash64,
)

from foldspar.functions.columns import ColumnLike, column, fill_null
from foldspar.llm import files
from foldspar.llm.batches import Batches, map_batches, map_rows, slice_text_batches
from foldspar.llm.frames import select_id_and_text, column_type_ddl
from foldspar.llm.perfect_hash import PerfectHash
from foldspar.llm.tokenizing import shared_encoder
from foldspar.operators.joins import join_lookup
from foldspar.operators.ordering import running_totals, sort_with_index
from foldspar.session import shuffle_partitions
from foldspar.sources import storage

SHARD_TOKENS = 1 << 29
BUCKET_KEYS = 1 << 15
INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<i8"), ("shard", "<i8"), ("offset", "<i8"), ("n_tokens", "<i8")]
)

_LENGTH_BYTES = 8
_PAGE_ENTRIES = 256
_READ_BATCH_TOKENS = 1 << 21


def _with_hash_buckets(keys: DataFrame, n_buckets: int) -> DataFrame:
    """Add two independent hashes of ``id`` and ``occurrence``, and a ``bucket`` derived from the first."""
    key_columns = [col("id").isNull(), "id", col("occurrence").cast("long")]
    hashes = keys.withColumns(
        {
            "key_hash": xxhash64(lit(1), *key_columns),
            "fingerprint": xxhash64(lit(2), *key_columns),
        }
    )
    return hashes.withColumn("bucket", pmod("key_hash", lit(n_buckets)))


class TokenStore(NamedTuple):
    """A handle to a persisted token store."""

    root: str
    key_type: str
    dtype: str
    end_id: int
    n_documents: int
    n_tokens: int
    n_buckets: int

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Open a fully written store."""
        return cls(
            storage.qualify_path(spark, folder),
            **storage.read_json(spark, storage.join(folder, "store.json")),
        )

    def shards(self, spark: SparkSession) -> DataFrame:
        """Return ``shard``, ``file``, ``shard_start`` and ``shard_tokens``. ``shard`` order is token stream order."""
        return spark.read.parquet(storage.join(self.root, "shard_list"))

    def locate(
        self,
        keys: DataFrame,
        id_column: str = "doc_id",
        occurrence: ColumnLike | None = None,
    ) -> DataFrame:
        """Look up keys in the index and return the id, ``occurrence``, ``file``, ``offset``, ``n_tokens`` and ``start``.

        ``offset`` is the document's token offset in its file, and ``start`` its token offset in the whole store.
        Duplicate ids are distinguished by a zero-based ``occurrence``, which defaults to 0. Each row of ``keys``
        produces one output row, or none if the key is not found.
        """
        spark, root = keys.sparkSession, self.root

        def probe_index(rows: Iterator[dict]) -> Iterator[dict]:
            with files.RangeReader(root) as reader:
                for index_file, bucket_rows in groupby(rows, itemgetter("index_file")):
                    yield from _probe_bucket(reader, index_file, bucket_rows)

        lookup_keys = keys.select(
            column(id_column).cast(self.key_type).alias("id"),
            (lit(0) if occurrence is None else column(occurrence))
            .cast("long")
            .alias("occurrence"),
        )
        index_files = spark.read.parquet(storage.join(root, "index_list"))
        bucketed_keys = join_lookup(
            _with_hash_buckets(lookup_keys, self.n_buckets), index_files, ["bucket"]
        ).filter("index_file IS NOT NULL")
        # Salt the partition key so that a bucket spans several tasks when there are fewer buckets than tasks.
        n_tasks = shuffle_partitions(spark)
        salt = pmod("fingerprint", lit(math.ceil(n_tasks / self.n_buckets)))
        bucketed_keys = bucketed_keys.repartition(
            n_tasks, "bucket", salt
        ).sortWithinPartitions("bucket")
        matches = map_rows(
            bucketed_keys,
            probe_index,
            f"id {self.key_type}, occurrence long, shard long, offset long, n_tokens long",
        )
        start = (col("shard_start") + col("offset")).alias("start")
        locations = join_lookup(matches, self.shards(spark), ["shard"])
        return locations.select(
            col("id").alias(id_column),
            "occurrence",
            "file",
            "offset",
            "n_tokens",
            start,
        )

    def fetch(
        self,
        keys: DataFrame,
        id_column: str = "doc_id",
        occurrence: ColumnLike | None = None,
    ) -> DataFrame:
        """Return the ``locate`` columns plus ``ids``: the token ids and end token as little-endian 32-bit integers."""
        root, dtype = self.root, np.dtype(self.dtype)

        def read_tokens(rows: Iterator[dict]) -> Iterator[dict]:
            with files.RangeReader(root) as reader:
                for row in rows:
                    token_bytes = reader.read(
                        row["file"],
                        row["offset"] * dtype.itemsize,
                        row["n_tokens"] * dtype.itemsize,
                    )
                    yield row | {
                        "ids": np.frombuffer(token_bytes, dtype).astype("<u4").tobytes()
                    }

        locations = self.locate(keys, id_column, occurrence).withColumnRenamed(
            id_column, "id"
        )
        chunk_index = floor(col("offset") / _READ_BATCH_TOKENS)
        partitioned = locations.repartition(
            shuffle_partitions(keys.sparkSession), "file", chunk_index
        )
        ddl = f"id {self.key_type}, occurrence long, file string, offset long, n_tokens long, start long, ids binary"
        return map_rows(
            partitioned.sortWithinPartitions("start"), read_tokens, ddl
        ).withColumnRenamed("id", id_column)


def _probe_bucket(
    reader: files.RangeReader, index_file: str, lookup_rows: Iterator[dict]
) -> Iterator[dict]:
    """Look up keys in one bucket, reading only its perfect hash function and the index pages that the keys map to."""
    hash_size = int.from_bytes(reader.read(index_file, 0, _LENGTH_BYTES), "little")
    perfect_hash = PerfectHash.from_bytes(
        reader.read(index_file, _LENGTH_BYTES, hash_size)
    )
    for rows in batched(lookup_rows, BUCKET_KEYS):
        keys = np.array(
            [(row["key_hash"], row["fingerprint"]) for row in rows], np.int64
        ).view(np.uint64)
        hits = sorted(
            (slot, row_index)
            for row_index, slot in enumerate(perfect_hash.slots(keys).tolist())
            if slot >= 0
        )
        for page_start, page_hits in groupby(
            hits, lambda hit: hit[0] - hit[0] % _PAGE_ENTRIES
        ):
            page_size = (
                min(_PAGE_ENTRIES, perfect_hash.bits.n_ones - page_start)
                * INDEX_ENTRY_DTYPE.itemsize
            )
            page = reader.read(
                index_file,
                _LENGTH_BYTES + hash_size + page_start * INDEX_ENTRY_DTYPE.itemsize,
                page_size,
            )
            entries = np.frombuffer(page, INDEX_ENTRY_DTYPE)
            for slot, row_index in page_hits:
                entry = dict(
                    zip(INDEX_ENTRY_DTYPE.names, entries[slot - page_start].item())
                )
                if entry["fingerprint"] == rows[row_index]["fingerprint"]:
                    yield rows[row_index] | entry


def _write_shards(
    docs: DataFrame,
    root: str,
    tokenizer_json: str,
    by_word: bool,
    end_id: int,
    shard_tokens: int,
) -> DataFrame:
    """Sort, encode and write with one shuffle, and return each row's ``shard``, ``file``, ``offset`` and length."""
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def write_partition(batches: Batches) -> Iterator[dict]:
        slices = slice_text_batches(batches)
        for shard, first_batch in enumerate(
            slices, TaskContext.get().partitionId() << 32
        ):
            shard_file = files.unique_attempt_path("shards", "bin")
            offset = 0
            with files.create(root, shard_file) as output:
                for batch in chain([first_batch], slices):
                    ids, bounds = shared_encoder(
                        tokenizer_broadcast.value, by_word
                    ).encode(batch["text"])
                    output.write(np.insert(ids, bounds[1:], end_id).tobytes())
                    offsets = offset + bounds + np.arange(len(bounds))
                    locations = {
                        "shard": [shard] * len(batch),
                        "file": [shard_file] * len(batch),
                        "offset": offsets[:-1],
                    }
                    yield {"id": batch["id"], "n_tokens": np.diff(offsets), **locations}
                    if (offset := offsets[-1]) >= shard_tokens:
                        break

    # The last two sort keys break ties between duplicate ids and let even identical rows span several partitions.
    keyed_docs = docs.withColumns(
        {
            "text": make_valid_utf8("text"),
            "text_hash": xxhash64("text"),
            "origin": spark_partition_id(),
        }
    )
    sort_keys = [asc_nulls_last("id"), "text_hash", "origin"]
    sorted_docs = (
        keyed_docs.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("id", "text")
    )
    return map_batches(
        sorted_docs,
        write_partition,
        f"id {column_type_ddl(docs, 'id')}, shard long, file string, offset long, n_tokens long",
    )


def _write_index(locations: DataFrame, root: str, n_buckets: int) -> DataFrame:
    def write_bucket(bucket: pa.Table) -> pa.Table:
        keys = np.stack(
            [bucket[name].to_numpy() for name in ("key_hash", "fingerprint")], axis=1
        ).view(np.uint64)
        perfect_hash = PerfectHash.build(keys)
        entries = np.empty(len(keys), INDEX_ENTRY_DTYPE)
        slots = perfect_hash.slots(keys)
        for field in INDEX_ENTRY_DTYPE.names:
            entries[field][slots] = bucket[field].to_numpy()
        index_file = files.unique_attempt_path("index", "mph")
        serialized_hash = perfect_hash.to_bytes()
        with files.create(root, index_file) as output:
            output.write(
                len(serialized_hash).to_bytes(_LENGTH_BYTES, "little")
                + serialized_hash
                + entries.tobytes()
            )
        return pa.table({"bucket": bucket["bucket"][:1], "index_file": [index_file]})

    with_occurrence = sort_with_index(
        locations.drop("file"), ["shard", "offset"], ["id"], "occurrence"
    )
    buckets = (
        _with_hash_buckets(with_occurrence, n_buckets)
        .select("bucket", "key_hash", *INDEX_ENTRY_DTYPE.names)
        .groupBy("bucket")
    )
    return buckets.applyInArrow(write_bucket, "bucket long, index_file string")


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    id_column: str = "doc_id",
    text: ColumnLike = "text",
    by_word: bool = False,
    shard_tokens: int = SHARD_TOKENS,
    bucket_keys: int = BUCKET_KEYS,
) -> TokenStore:
    """Tokenize every row and write a token store to a new directory. See ``tokenizing.Encoder`` for ``by_word``.

    The tokenizer file is read on the driver and broadcast. Null text is treated as empty and stored as just the end
    token. A null id sorts last and can be looked up. Rows with duplicate ids are all stored, ordered by text hash.
    Other columns are ignored. Empty input produces a store in which every lookup misses.
    """
    spark = docs.sparkSession
    root = storage.qualify_path(
        spark, storage.output_folder(spark, folder, "token_store")
    )
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    dtype = shared_encoder(tokenizer_json, by_word).dtype
    if not 0 <= end_id <= np.iinfo(dtype).max:
        raise ValueError(
            f"the end id {end_id} does not fit the {8 * dtype.itemsize} bits of this tokenizer's ids"
        )

    texts = select_id_and_text(docs, id_column, text)
    locations = storage.checkpoint(
        _write_shards(texts, root, tokenizer_json, by_word, end_id, shard_tokens)
    )
    shards = locations.groupBy("shard", "file").agg(
        F.sum("n_tokens").alias("shard_tokens")
    )
    shard_start = (col("running_shard_tokens") - col("shard_tokens")).alias(
        "shard_start"
    )
    shards = running_totals(shards, ["shard_tokens"], ["shard"]).select(
        "shard", "file", shard_start, "shard_tokens"
    )
    storage.save_table(shards, storage.join(root, "shard_list"))

    n_documents, n_tokens = locations.agg(
        count("*"), fill_null(F.sum("n_tokens"), 0)
    ).first()
    n_buckets = max(1, math.ceil(n_documents / bucket_keys))
    storage.save_table(
        _write_index(locations, root, n_buckets), storage.join(root, "index_list")
    )
    store = TokenStore(
        root,
        column_type_ddl(texts, "id"),
        dtype.str,
        end_id,
        n_documents,
        n_tokens,
        n_buckets,
    )
    metadata = {
        name: value for name, value in store._asdict().items() if name != "root"
    }
    storage.write_json(spark, storage.join(root, "store.json"), metadata)
    return store
