"""Streaming decoding of acoustic frame scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size, trim

from foldspar.plans.speech.corpus import read_alphabet
from foldspar.sources import storage
from foldspar.sources.schemas import FRAME_SCORES
from foldspar.sources.tables import stream_table
from foldspar.streaming.sinks import append_sink, run_until_caught_up, read_appended


def stream_speech_decode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each new utterance's greedy-decoded transcript to ``transcripts``, and return all transcripts so far.

    Utterances with null scores are written to ``unscored``.
    """
    output_dir = storage.output_folder(spark, output_dir, "speech-stream", resume=True)
    alphabet = read_alphabet(spark, data_dir)
    utterances = stream_table(spark, data_dir, FRAME_SCORES)
    decoded_df = utterances.withColumn(
        "ids", alphabet.collapse_frame_predictions("scores")
    )
    transcripts = decoded_df.filter("scores IS NOT NULL").select(
        "utterance",
        size("scores").alias("n_frames"),
        size("ids").alias("n_tokens"),
        trim(alphabet.to_text("ids")).alias("text"),
    )
    run_until_caught_up(
        append_sink(transcripts, output_dir, "transcripts"),
        append_sink(
            utterances.filter("scores IS NULL").select("utterance"),
            output_dir,
            "unscored",
        ),
    )
    return read_appended(spark, output_dir, "transcripts", transcripts.schema)


PLANS = [stream_speech_decode]
