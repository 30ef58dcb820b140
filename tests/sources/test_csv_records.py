"""Check that reading a multiline CSV file across parallel tasks matches a sequential read."""

import csv
import gzip
import io
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from foldspar.sources.csv_files import add_row_numbers, read_csv
from foldspar.sources.csv_records import compute_quote_states

HEADER = ["id", "first text", "second"]
# Synthetic fragments that resemble field and record delimiters.
FIELD_FRAGMENTS = [
    '"',
    '""',
    ",",
    "\n",
    "\r\n",
    '"\n',
    '\n"',
    '",',
    "\n7,a,b\n",
    "\\",
    " ",
    "é😀",
    "￿",
    "#",
    "word",
]


def make_edge_case_records(n_records):
    rng = random.Random(0)
    records = [
        [
            str(key),
            *(
                "".join(rng.choices(FIELD_FRAGMENTS, k=rng.randrange(7)))
                for _ in range(2)
            ),
        ]
        for key in range(n_records)
    ]
    records[n_records // 2][1] = "a line without any quote\n" * 150
    records[n_records // 3][2] = "one long line " * 200 + "\nand its end"
    return records


def to_csv_bytes(records, line_end="\n"):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows([HEADER, *records])
    return buffer.getvalue().encode()


def read_csv_records(spark, path):
    df = read_csv(spark, str(path), verbatim=HEADER, multiline=True, keep_place=True)
    return [
        list(row)
        for row in add_row_numbers(df, "line").sort("line").drop("line").collect()
    ]


@given(st.lists(st.tuples(st.booleans(), st.booleans()), min_size=1), st.booleans())
@settings(deadline=None)
def test_quote_states_match_sequential_scan(transitions, state):
    actual = compute_quote_states(
        pa.record_batch(
            list(map(list, zip(*transitions))), ["from_outside", "from_inside"]
        ),
        state,
    )
    assert actual.tolist() == [state := transition[state] for transition in transitions]


@pytest.mark.parametrize(
    ("line_end", "split_bytes"), [("\n", 301), ("\r\n", 997), ("\n", 1 << 20)]
)
def test_reads_quoted_fields_across_split_boundaries(
    spark, tmp_path, session_setting, line_end, split_bytes
):
    session_setting("spark.sql.files.maxPartitionBytes", split_bytes)
    session_setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    records = make_edge_case_records(300)
    path = tmp_path / "posts.csv"
    path.write_bytes(b"\xef\xbb\xbf" + to_csv_bytes(records, line_end))
    assert read_csv_records(spark, path) == records
    partition_ids_df = (
        read_csv(spark, str(path), infer_types=False, multiline=True)
        .select(spark_partition_id())
        .distinct()
    )
    assert partition_ids_df.count() > path.stat().st_size // split_bytes // 2


def test_reads_plain_and_compressed_files_in_same_partition(
    spark, tmp_path, session_setting
):
    session_setting("spark.sql.files.minPartitionNum", 1)
    records = make_edge_case_records(30)
    (tmp_path / "part-0.csv").write_bytes(
        to_csv_bytes(records[:10]).removesuffix(b"\n")
    )
    (tmp_path / "part-1.csv").write_bytes(to_csv_bytes([]))
    (tmp_path / "part-2.csv.gz").write_bytes(gzip.compress(to_csv_bytes(records[10:])))
    assert read_csv_records(spark, tmp_path) == records


def test_unescaped_quotes_and_blank_lines_match_spark_multiline_reader(
    spark, tmp_path, session_setting
):
    session_setting("spark.sql.files.maxPartitionBytes", 16)
    path = tmp_path / "loose.csv"
    path.write_text('id,a,b\n1,5" nail,"two\n\nlines"\n\n2,x,say "hi"\n3,"""",y\n')
    expected = spark.read.csv(
        str(path), header=True, escape='"', multiLine=True
    ).collect()
    assert (
        sorted(read_csv(spark, str(path), infer_types=False, multiline=True).collect())
        == expected
    )


@pytest.mark.parametrize(
    ("second_file", "message"),
    [
        ('a,b\n1,"open\n', "ends inside"),
        ("a,b\n1,2,3\n", "must have the columns"),
        ("b,a\n", "must have the columns"),
    ],
)
def test_malformed_files_fail_even_when_all_columns_are_pruned(
    spark, tmp_path, second_file, message
):
    (tmp_path / "0.csv").write_text("a,b\n" + "1,2\n" * 9)
    (tmp_path / "1.csv").write_text(second_file)
    with pytest.raises((ValueError, PySparkException), match=message):
        read_csv(spark, str(tmp_path), infer_types=False, multiline=True).count()
