"""Build a training corpus from raw recordings and transcribed clips."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, lit, when

from foldspar.functions.columns import first_match
from foldspar.functions.strings import normalize_ascii, strip_punctuation
from foldspar.functions.transcripts import IGNORED_LABEL, Alphabet
from foldspar.operators.audio import (
    TARGET_RATE,
    augment_corpus,
    resample_clips,
    standardize_audio,
    waveform_features,
)
from foldspar.operators.corpus import (
    Padding,
    audio_defect,
    corpus_hours,
    pad_batches,
    prepare_vocabulary,
    sample_count,
)
from foldspar.operators.splits import exact_sample_condition
from foldspar.session import run_concurrently
from foldspar.sources import storage
from foldspar.sources.csv_files import write_report
from foldspar.sources.fingerprints import fingerprint
from foldspar.sources.schemas import SPEECH_CLIPS, VOCAB_TOKENS
from foldspar.sources.tables import (
    read_corpus,
    read_recordings,
    read_table,
    table_fingerprint,
)

# The splits of each corpus that go into the merged training corpus.
MERGED_SPLITS = {"crowd": "train", "books": "train+validation", "prompts": "train"}
MAX_DEV_CLIPS = 5000
SAMPLE_SIZES = {"train": 10_000, "validation": 2_000}
SAMPLE_SEED = 42
AUGMENT_SEED = 7
BATCH_SIZE = 16


def read_alphabet(spark: SparkSession, data_dir: str) -> Alphabet:
    """Load the 'speech' vocabulary as an ``Alphabet``."""
    return prepare_vocabulary(
        read_table(spark, data_dir, VOCAB_TOKENS).filter("vocab = 'speech'")
    )


def training_defect() -> Column:
    """Return the reason a clip is invalid for training, or null if it is valid."""
    training_checks = [
        (col("audio.sampling_rate") != TARGET_RATE, f"not at {TARGET_RATE} Hz"),
        (col("sentence").isNull(), "no sentence"),
    ]
    return coalesce(audio_defect(), first_match(training_checks))


def hours_per_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total clips, usable clips, samples and hours for each corpus and split."""
    clips = read_table(spark, data_dir, SPEECH_CLIPS)
    return corpus_hours(
        clips, ["corpus", "split"], sample_count(), col("audio.sampling_rate")
    )


def audio_standardize(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode WAV files to mono 16 kHz and write ``recordings``, partitioned by status, with rejection reasons."""
    output_dir = storage.output_folder(spark, output_dir, "speech-standardize")
    decoded_df = standardize_audio(read_recordings(spark, data_dir), col("audio.bytes"))
    recordings = decoded_df.select(
        "filename",
        when(col("defect").isNull(), "ok").otherwise("rejected").alias("status"),
        col("defect").alias("reason"),
        "channels",
        "source_rate",
        "source_frames",
        "source_rms",
        array_size("samples").cast("bigint").alias("n_samples"),
        "samples",
    )
    return storage.save_table(
        recordings, storage.join(output_dir, "recordings"), "status"
    ).drop("reason")


def speech_merge_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the corpora into one 16 kHz ``corpus`` table with normalised transcripts and a train/dev split."""
    output_dir = storage.output_folder(spark, output_dir, "speech-merge")
    clips = read_corpus(spark, data_dir, MERGED_SPLITS).withColumn(
        "reason", audio_defect()
    )
    # Checkpoint a narrow projection so that writing rejected clips and sampling the dev set do not reread the audio.
    clip_status_df = storage.checkpoint(clips.select("clip_path", "corpus", "reason"))
    clip_status_df.filter("reason IS NOT NULL").write.parquet(
        storage.join(output_dir, "rejected")
    )
    valid_df = clip_status_df.filter("reason IS NULL")
    is_dev = exact_sample_condition(
        valid_df, lambda n: min(MAX_DEV_CLIPS, n // 10), "clip_path", SAMPLE_SEED
    )

    merged_df = resample_clips(clips.filter("reason IS NULL")).select(
        "clip_path",
        "corpus",
        normalize_ascii("sentence").alias("text"),
        sample_count().cast("bigint").alias("n_samples"),
        when(is_dev, "dev").otherwise("train").alias("role"),
        "audio",
    )
    saved_df = storage.save_table(
        merged_df, storage.join(output_dir, "corpus"), "role"
    ).drop("audio")
    write_report(
        corpus_hours(saved_df, ["role"], "n_samples", lit(TARGET_RATE)),
        output_dir,
        "hours",
    )
    return saved_df


def prepare_clips(clips: DataFrame, alphabet: Alphabet) -> DataFrame:
    """Filter to clips valid for training and add the cleaned ``text``, ``label_ids`` and normalised waveform."""
    valid_df = clips.filter(training_defect().isNull()).withColumn(
        "text", strip_punctuation("sentence")
    )
    labelled_df = valid_df.withColumn("label_ids", alphabet.encode_transcripts("text"))
    prepared_df = waveform_features(labelled_df, col("audio.samples"))
    return prepared_df.select(
        "clip_path", "split", "text", "label_ids", "input_length", "input_values"
    )


def speech_prepare_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build model inputs and character labels for the train and validation clips.

    Each split is materialised as the stages ``raw``, ``rejected``, ``prepared`` and ``sample``. A rerun in the same
    directory reuses completed stages and rebuilds the rest. Changing the clips or tokens invalidates every stage.
    """
    output_dir = storage.output_folder(spark, output_dir, "speech-prepare", resume=True)
    alphabet = read_alphabet(spark, data_dir)
    cache_key = fingerprint(
        table_fingerprint(spark, data_dir, SPEECH_CLIPS),
        alphabet,
        SAMPLE_SIZES,
        SAMPLE_SEED,
    )

    def prepare_split(split: str) -> DataFrame:
        def run_stage(name: str, build: Callable[[], DataFrame]) -> DataFrame:
            return storage.materialize(
                spark, storage.join(output_dir, split, name), build, cache_key
            )

        def build_sample_filter() -> Column:
            return exact_sample_condition(
                prepared_df, lambda _: SAMPLE_SIZES[split], "clip_path", SAMPLE_SEED
            )

        raw_df = run_stage("raw", lambda: read_corpus(spark, data_dir, split))
        run_stage(
            "rejected",
            lambda: raw_df.select(
                "clip_path", training_defect().alias("reason")
            ).dropna(),
        )
        prepared_df = run_stage("prepared", lambda: prepare_clips(raw_df, alphabet))
        run_stage("sample", lambda: prepared_df.filter(build_sample_filter()))
        return prepared_df

    return reduce(
        DataFrame.unionByName, run_concurrently(spark, prepare_split, SAMPLE_SIZES)
    )


def speech_padded_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each split's valid clips into batches of 16, padding audio and labels to the batch's maximum length."""
    clips = read_table(spark, data_dir, SPEECH_CLIPS).filter(training_defect().isNull())
    examples = clips.select(
        "clip_path",
        "split",
        col("audio.samples").alias("input_values"),
        read_alphabet(spark, data_dir)
        .encode_transcripts(strip_punctuation("sentence"))
        .alias("label_ids"),
    )
    padding_specs = {
        "input_values": Padding(0.0, length="padded_length", mask="attention_mask"),
        "label_ids": Padding(IGNORED_LABEL, length="label_length"),
    }
    padded_df = pad_batches(
        examples, padding_specs, BATCH_SIZE, "clip_path", partition_by=["split"]
    )
    batch_cols = ["batch_no", "padded_length", "label_length"]
    return padded_df.select(
        "clip_path", "split", *batch_cols, "input_values", "attention_mask", "label_ids"
    )


def speech_augment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augment the training clips with random time masking and additive noise, seeded for reproducibility."""
    clips = read_corpus(spark, data_dir, "train").withColumn(
        "n_samples", sample_count()
    )
    non_empty_df = clips.filter("n_samples > 0").select(
        "clip_path", "n_samples", "audio.samples"
    )
    augmented_df = augment_corpus(non_empty_df, "samples", "clip_path", AUGMENT_SEED)
    return augmented_df.select(
        "clip_path", "n_samples", "mask_start", "mask_length", "samples"
    )


PLANS = [
    hours_per_corpus,
    audio_standardize,
    speech_merge_job,
    speech_prepare_job,
    speech_padded_batches,
    speech_augment,
]
