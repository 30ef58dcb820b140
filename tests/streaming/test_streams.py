"""Check that final streaming results match batch results regardless of arrival order or restarts."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from foldspar.streaming import sinks, sql
from foldspar.streaming.churn import stream_churn_scoring
from foldspar.streaming.rain import stream_rain_accuracy
from foldspar.streaming.speech import stream_speech_decode

STREAMS = {
    "subscribers": (stream_churn_scoring, sql.CHURN_SCORES),
    "rain_reports": (stream_rain_accuracy, sql.DAILY_ACCURACY),
    "frame_scores": (stream_speech_decode, sql.GREEDY_TRANSCRIPTS),
}


def test_read_upserted_skips_batches_before_latest_snapshot(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "SNAPSHOT_EVERY", 2)
    (tmp_path / "in").mkdir()
    for i, letters in enumerate(["ab", "bc", "b", "d"]):
        (tmp_path / "in" / f"{i}.txt").write_text("\n".join(letters))
    counts_df = (
        spark.readStream.option("maxFilesPerTrigger", 1)
        .text(str(tmp_path / "in"))
        .groupBy("value")
        .count()
    )
    sinks.run_until_caught_up(
        sinks.upsert_sink(counts_df, str(tmp_path), "counts", ["value"])
    )
    # Corrupt the batches before the snapshot to verify that they are not read.
    for part_file in tmp_path.glob("counts/*[01]/*/*.parquet"):
        part_file.write_bytes(b"unreadable")
    result_df = sinks.read_upserted(
        spark, str(tmp_path), "counts", counts_df.schema, ["value"]
    )
    assert dict(result_df.collect()) == {"a": 1, "b": 3, "c": 1, "d": 1}
