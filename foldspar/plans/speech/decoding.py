"""Acoustic model inference, frame log probabilities, greedy decoding and word error rate evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, get, posexplode, size, when

from foldspar.functions.columns import first_match
from foldspar.functions.scores import arg_max, best_log_probability
from foldspar.functions.strings import keep_alphanumeric, strip_punctuation
from foldspar.models.scoring import load_dense_network, score_frames
from foldspar.operators.aggregates import with_overall_group
from foldspar.operators.audio import (
    TARGET_RATE,
    check_recordings,
    standardize_audio,
    waveform_features,
)
from foldspar.operators.evaluation import pool_error_rates, word_error_rate
from foldspar.operators.joins import join_on_key
from foldspar.operators.layout import ensure_parallelism
from foldspar.plans.outputs import SUBMISSION
from foldspar.plans.speech.corpus import read_alphabet
from foldspar.sources import storage
from foldspar.sources.csv_files import write_predictions
from foldspar.sources.schemas import ACOUSTIC_WEIGHTS, FRAME_SCORES, SPEECH_CLIPS
from foldspar.sources.tables import read_corpus, read_recordings, read_table

# Acoustic model framing, in samples: window size, hop length and left context.
FRAME_WIDTH, FRAME_HOP, FRAME_LEAD = 32, 8, 12


def _with_frame_scores(clips: DataFrame, model_dir: str) -> DataFrame:
    """Add frame ``scores`` for each row's 16 kHz ``samples``, using the ``acoustic_weights`` in ``model_dir``."""
    model = load_dense_network(
        read_table(clips.sparkSession, model_dir, ACOUSTIC_WEIGHTS)
    )
    return score_frames(
        waveform_features(clips, "samples"),
        "input_values",
        model,
        FRAME_WIDTH,
        FRAME_HOP,
        FRAME_LEAD,
    )


def speech_acoustic_scores(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Compute frame scores for every non-empty 16 kHz clip with a pretrained acoustic model.

    The model is loaded from the ``acoustic_weights`` table in ``model_path``, which defaults to ``data_dir``.
    """
    clips = read_table(spark, data_dir, SPEECH_CLIPS).filter(
        col("audio.sampling_rate") == TARGET_RATE
    )
    clips = ensure_parallelism(
        clips.select("clip_path", "audio.samples").filter("size(samples) > 0"),
        "clip_path",
    )
    scores_df = _with_frame_scores(clips, model_path or data_dir)
    return scores_df.select("clip_path", size("scores").alias("n_frames"), "scores")


def frame_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each frame's most likely token, its log probability and the blank token's log probability."""
    alphabet = read_alphabet(spark, data_dir)
    utterances = read_table(spark, data_dir, FRAME_SCORES)
    frames = utterances.select(
        "utterance", posexplode("scores").alias("frame_no", "frame")
    )
    best_cols = {
        "best_index": arg_max(alphabet.checked_frame("frame")),
        "best_log_prob": best_log_probability("frame"),
    }
    blank_margin = get("frame", alphabet.blank).cast("double") - get(
        "frame", "best_index"
    ).cast("double")
    return frames.withColumns(best_cols).select(
        "utterance",
        "frame_no",
        "best_index",
        alphabet.token("best_index").alias("best_token"),
        "best_log_prob",
        (col("best_log_prob") + blank_margin).alias("blank_log_prob"),
    )


def _write_transcripts(
    recordings: DataFrame, transcripts: DataFrame, output_dir: str
) -> DataFrame:
    """Write each recording's ``status`` and, if 'ok', its ``text``, plus the submission and ``rejected`` table."""
    validated_df = check_recordings(recordings, col("audio.bytes")).select(
        "filename", "defect"
    )
    is_invalid = col("defect").isNotNull()
    is_unscored = col("text").isNull()
    results_df = join_on_key(validated_df, [transcripts], "filename").select(
        "filename",
        first_match(
            [(is_invalid, "bad_audio"), (is_unscored, "no_scores")], "ok"
        ).alias("status"),
        when(~is_invalid, col("text")).alias("text"),
        coalesce("defect", when(is_unscored, "no frame scores")).alias("reason"),
    )
    saved_df = storage.save_table(results_df, storage.join(output_dir, "transcripts"))
    saved_df.filter("status <> 'ok'").drop("text").write.parquet(
        storage.join(output_dir, "rejected")
    )
    headers = {"filename": "filename", "text": "text"}
    write_predictions(
        saved_df.filter("status = 'ok'"), storage.join(output_dir, SUBMISSION), headers
    )
    return saved_df.drop("reason")


def speech_transcribe_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the uploaded recordings and greedily decode their frame scores into clean text.

    Both sides are reduced to short strings before the join to avoid shuffling audio or scores.
    """
    output_dir = storage.output_folder(spark, output_dir, "speech-transcribe")
    recordings = read_recordings(spark, data_dir)
    alphabet = read_alphabet(spark, data_dir)
    text = keep_alphanumeric(
        alphabet.to_text(alphabet.collapse_frame_predictions("scores"))
    )
    scores_df = read_table(spark, data_dir, FRAME_SCORES).withColumnRenamed(
        "utterance", "filename"
    )
    return _write_transcripts(
        recordings, scores_df.select("filename", text.alias("text")), output_dir
    )


def speech_model_transcribe_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_path: str | None = None
) -> DataFrame:
    """Transcribe raw recordings: convert them to mono 16 kHz, run a pretrained acoustic model and decode greedily.

    Writes the same outputs as ``speech_transcribe_job`` without requiring precomputed frame scores. The model is
    loaded as in ``speech_acoustic_scores``. Decoded samples and frame scores are never shuffled.
    """
    output_dir = storage.output_folder(spark, output_dir, "speech-model-transcribe")
    recordings = read_recordings(spark, data_dir)
    alphabet = read_alphabet(spark, data_dir)
    decoded_df = standardize_audio(
        ensure_parallelism(recordings, "filename"), col("audio.bytes")
    )
    # Keep unreadable files as empty clips, because filtering them out would make Spark decode every file twice.
    clips = decoded_df.select("filename", coalesce("samples", array()).alias("samples"))
    scores_df = _with_frame_scores(clips, model_path or data_dir)
    text = keep_alphanumeric(
        alphabet.to_text(alphabet.collapse_frame_predictions("scores"))
    )
    return _write_transcripts(
        recordings, scores_df.select("filename", text.alias("text")), output_dir
    )


def _decode_validation_clips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reference (``spoken``) and greedy hypothesis (``decoded``) words of each scored validation clip."""
    alphabet = read_alphabet(spark, data_dir)
    reference = alphabet.to_words(
        alphabet.encode_transcripts(strip_punctuation("sentence"))
    )
    hypothesis = alphabet.to_words(alphabet.collapse_frame_predictions("scores"))
    clips = read_corpus(spark, data_dir, "validation").filter("sentence IS NOT NULL")
    scores_df = read_table(spark, data_dir, FRAME_SCORES).filter("scores IS NOT NULL")
    return clips.select(
        "clip_path", "corpus", "client_id", reference.alias("spoken")
    ).join(
        scores_df.select(
            col("utterance").alias("clip_path"), hypothesis.alias("decoded")
        ),
        "clip_path",
    )


def speech_word_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the acoustic model's word error rate on the validation clips, per corpus and overall."""
    corpus_wer_df = word_error_rate(
        _decode_validation_clips(spark, data_dir), "spoken", "decoded", by=["corpus"]
    )
    return pool_error_rates(with_overall_group(corpus_wer_df, "corpus"), by=["corpus"])


def speech_speaker_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation word error rate per speaker to expose outliers hidden by the corpus-level rate."""
    return word_error_rate(
        _decode_validation_clips(spark, data_dir), "spoken", "decoded", by=["client_id"]
    )


PLANS = [
    speech_acoustic_scores,
    frame_log_probabilities,
    speech_transcribe_job,
    speech_model_transcribe_job,
    speech_word_error_rate,
    speech_speaker_error_rates,
]
