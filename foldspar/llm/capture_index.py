"""A two-level index from URLs to the byte ranges of their WARC records.

Captures are globally sorted by SURT (reversed-host) key and written as CDXJ lines (key, timestamp, JSON) in
independently compressed blocks. Each part file has a sidecar sparse index with one line per block: the first key,
offset and length. A lookup binary-searches for the part and then the block, and reads only that block.
"""

import gzip
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, chain, groupby
from operator import itemgetter
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    lit,
    regexp_replace,
    struct,
    to_json,
)

from foldspar.functions.columns import ColumnLike
from foldspar.llm import files
from foldspar.llm.batches import map_rows
from foldspar.llm.urls import reversed_host, surt_key
from foldspar.llm.warc import CAPTURE_DDL
from foldspar.session import shuffle_partitions
from foldspar.sources import storage

BLOCK_LINES = 1000

_PARTS_DIR = "index_parts"
_DIRECTORY_SUFFIX = ".idx"
# Sorts after every valid UTF-8 byte, so appending it to a prefix gives an upper bound for a prefix scan.
_MAX_KEY_SENTINEL = b"\xff"


class _IndexPart:
    """A sorted part file, searched through its sparse index."""

    def __init__(self, reader: files.RangeReader, file_name: str) -> None:
        entries = [
            line.split(b" ")
            for line in reader.read(file_name + _DIRECTORY_SUFFIX).split(b"\n")[:-1]
        ]
        self._first_keys = [key for key, _, _ in entries]

        @lru_cache(maxsize=2)
        def read_block(block_index: int) -> list[list[bytes]]:
            block = gzip.decompress(
                reader.read(file_name, *map(int, entries[block_index][1:]))
            )
            return [line.split(b" ", 2) for line in block.split(b"\n")[:-1]]

        self._read_block = read_block

    def between(self, low: bytes, high: bytes) -> Iterator[bytes]:
        """Yield the JSON of captures with keys in ``[low, high]``. Matches may start in the preceding block."""
        key = itemgetter(0)
        for block_index in range(
            max(bisect_left(self._first_keys, low) - 1, 0),
            bisect_right(self._first_keys, high),
        ):
            lines = self._read_block(block_index)
            yield from map(
                itemgetter(2),
                lines[
                    bisect_left(lines, low, key=key) : bisect_right(
                        lines, high, key=key
                    )
                ],
            )


class CaptureIndex(NamedTuple):
    """An index's root directory and each part's first key, last key and file name. There is one part per write task."""

    root: str
    parts: list[tuple[bytes, bytes, str]]

    @classmethod
    def write(
        cls, captures: DataFrame, index_dir: str, block_lines: int = BLOCK_LINES
    ) -> Self:
        """Index the output of ``warc.write_archives``. A URL with many captures can span blocks and parts."""
        root = storage.qualify_path(captures.sparkSession, index_dir)

        def write_part(rows: Iterator[dict]) -> Iterator[dict]:
            for first_row in rows:
                file_name = files.unique_attempt_path("index", "cdxj.gz")
                offset = 0
                with files.create(root, file_name) as part_file, files.create(
                    root, file_name + _DIRECTORY_SUFFIX
                ) as index_file:
                    for block in batched(chain([first_row], rows), block_lines):
                        lines = b"".join(
                            b"%b %b\n" % (row["key"], row["entry"]) for row in block
                        )
                        length = part_file.write(
                            gzip.compress(lines, compresslevel=6, mtime=0)
                        )
                        index_file.write(
                            b"%b %d %d\n" % (block[0]["key"], offset, length)
                        )
                        offset += length
                yield {
                    "first_key": first_row["key"],
                    "last_key": block[-1]["key"],
                    "file": file_name,
                }

        entry = concat_ws(
            " ", regexp_replace("captured_at", r"\D", ""), to_json(struct("*"))
        )
        entries_df = captures.select(
            surt_key("url").cast("binary").alias("key"),
            entry.cast("binary").alias("entry"),
        )
        sorted_df = (
            storage.checkpoint(entries_df)
            .repartitionByRange("key", "entry")
            .sortWithinPartitions("key", "entry")
        )
        parts_df = map_rows(
            sorted_df, write_part, "first_key binary, last_key binary, file string"
        )
        storage.save_table(parts_df, storage.join(index_dir, _PARTS_DIR))
        return cls.open(captures.sparkSession, index_dir)

    @classmethod
    def open(cls, spark: SparkSession, index_dir: str) -> Self:
        """Open an existing index."""
        parts = spark.read.parquet(storage.join(index_dir, _PARTS_DIR)).collect()
        return cls(
            storage.qualify_path(spark, index_dir),
            sorted((bytes(low), bytes(high), name) for low, high, name in parts),
        )

    def lookup(self, urls: DataFrame, url: ColumnLike = "url") -> DataFrame:
        """Return each capture matching the SURT key of any input URL once. A null URL matches captures with no URL."""
        return self._search(urls.select(surt_key(url).alias("key")), col("low"))

    def lookup_domains(
        self, domains: DataFrame, domain: ColumnLike = "domain"
    ) -> DataFrame:
        """Return the distinct captures for the given domains and their subdomains."""
        prefixes = explode(
            array(
                *[concat(reversed_host(domain), lit(delimiter)) for delimiter in "),:"]
            )
        )
        return self._search(
            domains.select(prefixes.alias("key")), concat("low", lit(_MAX_KEY_SENTINEL))
        ).distinct()

    def _search(self, keys: DataFrame, upper_bound: Column) -> DataFrame:
        root, parts = self

        def route_to_parts(rows: Iterator[dict]) -> Iterator[dict]:
            for key_range in rows:
                start = bisect_left(parts, key_range["low"], key=itemgetter(1))
                for _, _, file_name in parts[
                    start : bisect_right(parts, key_range["high"], key=itemgetter(0))
                ]:
                    yield key_range | {"file": file_name}

        def scan_ranges(rows: Iterator[dict]) -> Iterator[dict]:
            with files.RangeReader(root) as reader:
                for file_name, key_ranges in groupby(rows, itemgetter("file")):
                    part = _IndexPart(reader, file_name)
                    for key_range in key_ranges:
                        yield from (
                            {"capture": capture}
                            for capture in part.between(
                                key_range["low"], key_range["high"]
                            )
                        )

        ranges_df = (
            keys.distinct()
            .select(col("key").cast("binary").alias("low"))
            .withColumn("high", upper_bound)
        )
        routed_df = map_rows(
            ranges_df, route_to_parts, "file string, low binary, high binary"
        )
        routed_df = routed_df.repartition(
            shuffle_partitions(keys.sparkSession), "file"
        ).sortWithinPartitions("file", "low")
        matches_df = map_rows(routed_df, scan_ranges, "capture string")
        return matches_df.select(
            from_json("capture", CAPTURE_DDL).alias("capture")
        ).select("capture.*")
