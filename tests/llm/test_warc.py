"""All pages and URLs in this module are synthetic test data."""

import base64
import gzip
import hashlib
import re

import pytest

from foldspar.llm.capture_index import CaptureIndex
from foldspar.llm.warc import read_records, write_archives
from foldspar.session import default_settings
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    make_prose,
    table,
    with_clashing_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"
FORGED_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n"
PAGES = [
    *[
        (i, f"http://host{i % 5}.example.org/{i}", f"<p>{i % 40}</p>")
        for i in range(60)
    ],
    *[
        (100 + i, "https://example.com/busy", text)
        for i, text in enumerate(EDGE_CASE_TEXTS * 6)
    ],
    (200, None, FORGED_WARC_HEADER),
    (201, f"http://blog.example.com/a b{FORGED_WARC_HEADER}é", make_prose(0, 400_000)),
    (None, "http://example.community", FORGED_WARC_HEADER),
    *[(202, "not a url", "sent twice")] * 2,
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("archive") / "with blank"
    captures = write_archives(
        with_clashing_columns(table(spark, PAGES, PAGES_SCHEMA)),
        str(path),
        archive_bytes=4_000,
    )
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        CaptureIndex.write(captures, str(path), block_lines=4)
    return path


def page_ids(captures):
    return sorted(int(row.page_id) for row in captures.collect())


def test_all_pages_round_trip_through_index(spark, folder):
    index = CaptureIndex.open(spark, str(folder))
    assert len(index.parts) > 3
    actual = (
        read_records(index.lookup(table(spark, PAGES, PAGES_SCHEMA)), str(folder))
        .drop("url")
        .toArrow()
        .to_pylist()
    )
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        response_id = max(
            other_id or 0
            for other_id, _, other_html in PAGES
            if (other_html or "") == (html or "")
        )
        type_and_ref = (
            ("response", None)
            if page_id == response_id
            else ("revisit", str(response_id))
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (None if page_id is None else str(page_id), *type_and_ref, payload, digest)
        )
    assert sorted_rows(row.values() for row in actual) == sorted_rows(expected)


def test_archives_can_be_read_sequentially(folder):
    records = []
    for path in folder.glob("archives/*.warc.gz"):
        with gzip.open(path) as archive:
            while archive.readline() == b"WARC/1.1\r\n":
                header = b"".join(iter(archive.readline, b"\r\n")).decode()
                records.append(dict(re.findall("(.*?): (.*)\r\n", header)))
                assert archive.read(int(records[-1]["Content-Length"]) + 4).endswith(
                    b"\r\n\r\n"
                )
            assert archive.read() == b""
    warc_types = ("warcinfo", "response", "revisit")
    by_type = {
        warc_type: [rec for rec in records if rec["WARC-Type"] == warc_type]
        for warc_type in warc_types
    }
    assert len(by_type["warcinfo"]) > 3
    assert len(by_type["response"]) + len(by_type["revisit"]) == len(PAGES)
    digests = {
        rec["WARC-Record-ID"]: rec["WARC-Payload-Digest"] for rec in by_type["response"]
    }
    assert all(
        digests[rec["WARC-Refers-To"]] == rec["WARC-Payload-Digest"]
        for rec in by_type["revisit"]
    )


def test_lookups_by_url_and_by_domain(spark, folder):
    index = CaptureIndex.open(spark, str(folder))
    urls = table(
        spark,
        zip(["www.example.com/busy#end", "example.com/absent", "a.aaa", "z.zzz"]),
        "url string",
    )
    assert page_ids(index.lookup(urls)) == list(range(100, 142))
    domains = table(spark, zip(["example.com", "blog.example.com"]), "domain string")
    assert page_ids(index.lookup_domains(domains)) == [*range(100, 142), 201]


def test_lookup_reads_only_matching_block_and_record(spark, tmp_path):
    pages = table(spark, PAGES[:60], PAGES_SCHEMA)
    captures = write_archives(pages, str(tmp_path), min_revisit_bytes=9)
    assert page_ids(captures.filter("original IS NOT NULL")) == list(range(10, 20))
    index = CaptureIndex.write(captures, str(tmp_path), block_lines=4)
    # Corrupt the start of every file so that a full scan would fail.
    for path in tmp_path.glob("*/*.gz"):
        path.write_bytes(bytes(20) + path.read_bytes()[20:])
    assert (
        read_records(index.lookup(pages.filter("page_id = 19")), str(tmp_path))
        .first()
        .payload
        == b"<p>19</p>"
    )


def test_empty_table(spark, tmp_path):
    index = CaptureIndex.write(
        write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path)), str(tmp_path)
    )
    assert (
        read_records(
            index.lookup(table(spark, PAGES[:1], PAGES_SCHEMA)), str(tmp_path)
        ).collect()
        == []
    )
