import csv

import numpy as np
import pytest
from pyspark.errors import PySparkException
from foldspar.plans.tweets.ingest import ingest_tweets
from foldspar.sources.csv_files import MISSING_MARKERS, read_csv
from foldspar.sources.schemas import RAIN_TEMPLATE, TWEETS
from foldspar.sources.tables import read_recordings, read_table
from tests.odd_rows import EDGE_CASE_TEXTS, wav_bytes


def write_rows(path, rows, line_end="\n", encoding="utf-8"):
    with open(path, "w", newline="", encoding=encoding) as file:
        csv.writer(file, lineterminator=line_end).writerows(rows)


def write_train_test_csv(pdf, output_dir, label_col, header_mapping):
    """Write a pandas DataFrame as train and test CSV files in the raw source format."""
    for split, split_pdf in pdf.groupby("split"):
        drop_cols = ["split", "row_no", *([label_col] if split == "test" else [])]
        raw_pdf = split_pdf.drop(columns=drop_cols, errors="ignore").rename(
            columns=header_mapping
        )
        raw_pdf.to_csv(output_dir / f"{split.title()}.csv", index=False)


@pytest.mark.parametrize(
    ("line_end", "encoding"), [("\n", "utf-8"), ("\r\n", "utf-8-sig")]
)
def test_free_text_round_trips_unchanged(spark, tmp_path, line_end, encoding):
    train = [(f"train {i}", text, 1) for i, text in enumerate(EDGE_CASE_TEXTS)]
    test = [(f"test {i}", text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    write_rows(
        tmp_path / "train.csv",
        [("ID", "Tweets", "Labels"), *train, *train],
        line_end,
        encoding,
    )
    write_rows(tmp_path / "test.csv", [("ID", "Tweets"), *test], line_end, encoding)
    expected_texts = {
        text: None if text in ("", *MISSING_MARKERS) else text
        for text in EDGE_CASE_TEXTS
    }
    expected = [(key, "train", expected_texts[text], 1, 2) for key, text, _ in train]
    expected += [(key, "test", expected_texts[text], None, 1) for key, text in test]
    assert sorted(ingest_tweets(spark, str(tmp_path)).collect()) == sorted(expected)


def test_reading_only_test_split_returns_null_labels(spark, tmp_path):
    write_rows(tmp_path / "test.csv", [("ID", "Tweets"), ("a", "b")])
    assert read_table(spark, str(tmp_path), TWEETS, split="test").collect() == [
        ("a", "test", "b", None)
    ]


@pytest.mark.parametrize("name", ["rain_template.csv", "SampleSubmission.csv"])
def test_template_without_splits_is_read_from_one_file(spark, tmp_path, name):
    write_rows(tmp_path / name, [("ID", "Target"), ("z", 0), ("NA", 0)])
    assert sorted(read_table(spark, str(tmp_path), RAIN_TEMPLATE).collect()) == [
        ("NA", 1, "0"),
        ("z", 0, "0"),
    ]


def test_schema_inference_ignores_missing_value_markers(spark, tmp_path):
    write_rows(
        tmp_path / "a.csv",
        [("n", "x/y", "text"), (1, "NA", "7"), ("null", 2.5, "seven")],
    )
    df = read_csv(spark, str(tmp_path / "a.csv"))
    assert df.dtypes == [("n", "bigint"), ("x/y", "double"), ("text", "string")]
    assert df.collect() == [(1, None, "7"), (None, 2.5, "seven")]
    with pytest.raises(PySparkException, match="text must be int, not seven"):
        read_csv(spark, str(tmp_path / "a.csv"), {"text": "int"}).collect()


def test_reads_individual_wav_files_as_recordings_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_recordings(spark, str(tmp_path))
    content = wav_bytes(np.ones((4, 1)), 8000)
    (tmp_path / "take 1+2.WAV").write_bytes(content)
    (tmp_path / "notes.txt").write_text("not audio")
    assert read_recordings(spark, str(tmp_path)).collect() == [
        ("take 1+2.WAV", (content,))
    ]
