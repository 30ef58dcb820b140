"""Write pages as WARC 1.1 archives and read individual records by byte range.

Each record is a separate gzip member, so the files work with any WARC tool and support random access.
Payloads are deduplicated: each is stored once in a response record, and duplicates become revisit records.
"""

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from functools import lru_cache
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    lit,
    max_by,
    octet_length,
    sha1,
    struct,
    unhex,
    when,
)

from foldspar.functions.columns import ColumnLike, column
from foldspar.llm import files
from foldspar.llm.batches import map_rows
from foldspar.llm.frames import text_or_empty
from foldspar.llm.urls import encode_url_whitespace
from foldspar.operators.joins import join_lookup
from foldspar.session import shuffle_partitions
from foldspar.sources import storage

ARCHIVE_BYTES = 1 << 30
LOCATION_DDL = "struct<file: string, offset: long, length: long>"
CAPTURE_DDL = f"page_id string, url string, captured_at string, record {LOCATION_DDL}, original {LOCATION_DDL}"

# Profile URI defined by the WARC standard for revisits with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_PLACEHOLDER_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"
_READ_BATCH_BYTES = 4 << 20


def _sha1(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _serialize_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    headers = {**headers, "Content-Length": str(len(block))}
    head = "\r\n".join(
        [
            "WARC/1.1",
            *[
                f"{name}: {value}"
                for name, value in headers.items()
                if value is not None
            ],
        ]
    )
    return gzip.compress(
        head.encode() + _BLANK_LINE + block + _BLANK_LINE, compresslevel=4, mtime=0
    )


def _parse_record(gzip_member: bytes) -> tuple[dict[str, str], bytes]:
    """Return a record's WARC headers and HTTP message body."""
    head, _, rest = gzip.decompress(gzip_member).partition(_BLANK_LINE)
    version, *lines = head.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    if (
        not version.startswith("WARC/")
        or rest[int(headers["Content-Length"]) :] != _BLANK_LINE
    ):
        raise ValueError("the byte range is not one whole WARC record")
    return headers, rest[: -len(_BLANK_LINE)].partition(_BLANK_LINE)[2]


def _build_warcinfo_record(name: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(name),
        "WARC-Date": date,
        "WARC-Filename": name.rpartition("/")[2],
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: foldspar\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    digest = base64.b32encode(page["digest"]).decode()
    http_head = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    headers = {
        "WARC-Type": "revisit" if page["is_revisit"] else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"] or _PLACEHOLDER_URL,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if not page["is_revisit"]:
        return _serialize_record(headers, http_head + _BLANK_LINE + payload)
    headers |= {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(
            page["original_id"], page["original_url"], digest, date
        ),
        "WARC-Refers-To-Target-URI": page["original_url"] or _PLACEHOLDER_URL,
        "WARC-Refers-To-Date": date,
    }
    return _serialize_record(headers, http_head + _BLANK_LINE)


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Flag duplicates as revisits. Choosing responses shuffles only digests, and the lookup holds only duplicates."""

    def to_header_value(id_column: str) -> Column:
        return when(col(id_column).isNotNull(), encode_url_whitespace(col(id_column)))

    eligible = pages.filter(octet_length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals = eligible.agg(
        F.max(struct("id", "url")).alias("original"), count("*").alias("n_pages")
    )
    has_duplicates = col("original").isNotNull()
    return join_lookup(
        pages, originals.filter("n_pages > 1").drop("n_pages"), ["digest"]
    ).select(
        to_header_value("id").alias("page_id"),
        "url",
        "payload",
        "digest",
        has_duplicates.alias("has_copies"),
        (has_duplicates & ~col("id").eqNullSafe(col("original.id"))).alias(
            "is_revisit"
        ),
        to_header_value("original.id").alias("original_id"),
        col("original.url").alias("original_url"),
    )


def write_archives(
    pages: DataFrame,
    output_dir: str,
    id_column: str = "page_id",
    url: ColumnLike = "url",
    html: ColumnLike = "html",
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per row to ``output_dir/archives`` and return a location index with schema ``CAPTURE_DDL``.

    Among identical payloads of at least ``min_revisit_bytes``, the page with the largest id becomes the response.
    The others become revisits, with the response's location in ``original``. The index is saved to
    ``output_dir/captures``, and only the archives it references are part of the output. Records are timestamped
    with ``captured_at``, which defaults to the current time.

    Null HTML and null URLs are treated as empty, and an empty URL appears in the record as ``about:blank``. Null ids
    sort lowest. Rows tied for the largest id all become responses. Empty input produces no archive.
    Other columns are ignored. Each page is a single record held in task memory, regardless of its size.
    """
    root = storage.qualify_path(pages.sparkSession, output_dir)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for first_page in rows:
            name = files.unique_attempt_path("archives", "warc.gz")
            with files.create(root, name) as archive:
                offset = archive.write(_build_warcinfo_record(name, date))
                for page in chain([first_page], rows):
                    length = archive.write(_build_page_record(page, date))
                    del page["payload"]
                    yield page | {
                        "record": {"file": name, "offset": offset, "length": length}
                    }
                    offset += length
                    if offset >= archive_bytes:
                        break

    payload = text_or_empty(html).cast("binary").alias("payload")
    payloads_df = pages.select(
        column(id_column).alias("id"), encode_url_whitespace(url).alias("url"), payload
    )
    flagged_df = _mark_revisits(
        payloads_df.withColumn("digest", unhex(sha1("payload"))), min_revisit_bytes
    )
    ddl = f"page_id string, url string, digest binary, has_copies boolean, is_revisit boolean, record {LOCATION_DDL}"
    written_df = storage.checkpoint(map_rows(flagged_df, write_partition, ddl))
    originals = written_df.filter("has_copies AND NOT is_revisit").groupBy("digest")
    originals = originals.agg(max_by("record", "url").alias("original"))
    captures = join_lookup(written_df, originals, ["digest"]).select(
        "page_id",
        "url",
        lit(date).alias("captured_at"),
        "record",
        expr("IF(is_revisit, original, NULL) original"),
    )
    return storage.save_table(captures, storage.join(output_dir, "captures"))


def _read_record(
    reader: files.RangeReader, name: str, offset: int, length: int
) -> tuple[dict, bytes, str]:
    headers, payload = _parse_record(reader.read(name, offset, length))
    return headers, payload, _sha1(payload)


def read_records(captures: DataFrame, input_dir: str) -> DataFrame:
    """Read each capture's record by byte range, resolving revisits to the payload of their response.

    The result has ``page_id``, ``url``, ``record_type``, ``refers_to`` (the response's page id), ``payload`` and
    ``payload_digest``, all read from the archives. A payload that does not match its digest raises an error.
    Each task groups revisits by response, so it reads that response only once for the group.
    """
    spark = captures.sparkSession
    root = storage.qualify_path(spark, input_dir)

    def read_partition(rows: Iterator[dict]) -> Iterator[dict]:
        with files.RangeReader(root) as record_reader, files.RangeReader(
            root
        ) as original_reader:
            read_original = lru_cache(maxsize=1)(_read_record)
            for capture in rows:
                headers, payload, digest = _read_record(
                    record_reader, *capture["record"].values()
                )
                response_headers = {}
                if headers["WARC-Type"] == "revisit":
                    response_headers, payload, digest = read_original(
                        original_reader, *capture["original"].values()
                    )
                if headers["WARC-Payload-Digest"] != f"sha1:{digest}":
                    raise ValueError(
                        f"the payload of {headers['WARC-Record-ID']} does not match its digest"
                    )
                yield {
                    "page_id": headers.get("Page-ID"),
                    "url": headers["WARC-Target-URI"],
                    "record_type": headers["WARC-Type"],
                    "refers_to": response_headers.get("Page-ID"),
                    "payload": payload,
                    "payload_digest": digest,
                }

    offset_bucket = floor(col("record.offset") / _READ_BATCH_BYTES)
    locations = captures.select("record", "original").repartition(
        shuffle_partitions(spark), "record.file", offset_bucket
    )
    ddl = "page_id string, url string, record_type string, refers_to string, payload binary, payload_digest string"
    return map_rows(
        locations.sortWithinPartitions("original", "record"), read_partition, ddl
    )
