"""Audio processing on whole clips: decoding, resampling, normalization and augmentation.

Spark's higher-order array functions are interpreted per element, so these run in NumPy on Arrow batches.
"""

import io
import struct
import wave
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrow_udf,
    flatten,
    get,
    least,
    lit,
    pmod,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from foldspar.functions.columns import ColumnLike, column, fill_null, seeded_hash
from foldspar.operators.cleaning import add_columns
from foldspar.sources.storage import ship_package

TARGET_RATE = 16_000
PCM_FULL_SCALE = 32768
VARIANCE_FLOOR = 1e-7

# Exclusive upper bounds on mask width, in time steps and frequency channels.
TIME_MASK_LIMIT = 50
FREQUENCY_MASK_LIMIT = 15
NOISE_STD = 0.01

_SAMPLES_TYPE = pa.list_(pa.float32())
_DECODED_TYPE = pa.struct(
    {
        "defect": pa.string(),
        "channels": pa.int32(),
        "source_rate": pa.int32(),
        "source_frames": pa.int64(),
        "source_rms": pa.float64(),
        "samples": _SAMPLES_TYPE,
    }
)
_DECODED_DDL = "defect string, channels int, source_rate int, source_frames bigint, source_rms double, samples array<float>"
# Spark arrays must be under 2 GiB; upsampling a file whose header has a very low rate could exceed that.
_MAX_SAMPLES = 2**29 - 2**20


def iter_clips(list_array: pa.Array) -> Iterator[np.ndarray]:
    """Iterate over the rows of an Arrow list array without copying. Null rows yield empty arrays."""
    values = list_array.flatten().to_numpy(zero_copy_only=False)
    ends = np.cumsum(list_array.value_lengths().fill_null(0).to_numpy()).tolist()
    return (values[start:end] for start, end in zip([0, *ends], ends))


def _to_arrow_clips(signals: Iterable[np.ndarray]) -> pa.Array:
    return pa.array(
        [signal.astype(np.float32, copy=False) for signal in signals], _SAMPLES_TYPE
    )


def _resampled_length(n_samples: int, rate: int) -> int:
    return -(-n_samples * TARGET_RATE // rate)


def _resample(signal: np.ndarray, rate: int) -> np.ndarray:
    """Resample to ``TARGET_RATE`` by truncating or zero-padding the spectrum, which avoids aliasing."""
    if rate == TARGET_RATE or not len(signal):
        return signal
    length = _resampled_length(len(signal), rate)
    return np.fft.irfft(np.fft.rfft(signal, norm="forward"), length, norm="forward")


def _read_wav(content: bytes | None) -> tuple[np.ndarray, int]:
    """Return the samples (frames x channels) and rate of a 16-bit PCM WAV file. Raise ``ValueError`` if invalid."""
    if not content:
        raise ValueError("no bytes")
    # Streaming recorders leave the RIFF size unset, so override it and rely on the data chunk size.
    patched_content = content[:4] + b"\xff" * 4 + content[8:]
    try:
        with wave.open(io.BytesIO(patched_content)) as reader:
            channels, sample_width, rate, n_frames = reader.getparams()[:4]
            pcm = reader.readframes(n_frames)
    except (wave.Error, EOFError, RuntimeError, struct.error) as error:
        raise ValueError("not a PCM WAV file") from error
    if sample_width != 2:
        raise ValueError("not 16-bit")
    if not 0 < rate < 2**31:
        raise ValueError("no valid sampling rate")
    if n_frames == 0:
        raise ValueError("no samples")
    if len(pcm) < n_frames * channels * sample_width:
        raise ValueError("cut off")
    return np.frombuffer(pcm, np.int16).reshape(n_frames, channels), rate


def _decode(content: bytes | None, with_signal: bool) -> dict:
    try:
        frames, rate = _read_wav(content)
    except ValueError as error:
        return {"defect": str(error)}
    metadata = {
        "channels": frames.shape[1],
        "source_rate": rate,
        "source_frames": len(frames),
    }
    if not with_signal:
        return metadata
    if _resampled_length(len(frames), rate) > _MAX_SAMPLES:
        return {"defect": "too long for one row"}
    mono = frames.mean(axis=1) / PCM_FULL_SCALE
    return metadata | {
        "source_rms": np.sqrt(np.mean(mono**2)),
        "samples": _resample(mono, rate).astype(np.float32),
    }


def _decoded(df: DataFrame, content: ColumnLike, with_signal: bool) -> DataFrame:
    @arrow_udf(_DECODED_DDL)
    def decode(files: pa.Array) -> pa.Array:
        return pa.array(
            [_decode(file.as_py(), with_signal) for file in files], _DECODED_TYPE
        )

    ship_package(df.sparkSession)
    return df.withColumn("_decoded", decode(column(content)))


def check_recordings(df: DataFrame, content: ColumnLike) -> DataFrame:
    """Add ``defect`` with the validation error, or null for a complete, non-empty 16-bit PCM WAV file."""
    return _decoded(df, content, with_signal=False).select(
        *map(column, df.columns), "_decoded.defect"
    )


def standardize_audio(df: DataFrame, content: ColumnLike) -> DataFrame:
    """Decode WAV bytes to mono ``samples`` at 16 kHz and add source metadata.

    An unreadable file does not fail the job: ``defect`` holds the reason and the other new columns are null.
    """
    return _decoded(df, content, with_signal=True).select(
        *map(column, df.columns), "_decoded.*"
    )


def resample_clips(df: DataFrame, audio: str = "audio") -> DataFrame:
    """Resample decoded clips with a positive rate to 16 kHz. Clips already at that rate stay in the JVM."""

    @arrow_udf("array<float>")
    def resample(samples: pa.Array, rates: pa.Array) -> pa.Array:
        return _to_arrow_clips(map(_resample, iter_clips(samples), rates.to_pylist()))

    ship_package(df.sparkSession)
    samples = column(audio)["samples"]
    rate = column(audio)["sampling_rate"]
    resampled = when(rate == TARGET_RATE, samples).otherwise(
        resample(when(rate != TARGET_RATE, samples), rate)
    )
    return df.withColumn(
        audio,
        F.struct(resampled.alias("samples"), lit(TARGET_RATE).alias("sampling_rate")),
    )


def _standardize_clip(clip: np.ndarray) -> np.ndarray:
    signal = clip.astype(np.float64)
    return (
        (signal - signal.mean()) / np.sqrt(signal.var() + VARIANCE_FLOOR)
        if len(signal)
        else signal
    )


def waveform_features(df: DataFrame, samples: ColumnLike) -> DataFrame:
    """Add ``input_length`` and ``input_values``, scaled to zero mean and unit variance. Silent clips yield zeros."""

    @arrow_udf("array<float>")
    def standardize(clips: pa.Array) -> pa.Array:
        return _to_arrow_clips(map(_standardize_clip, iter_clips(clips)))

    ship_package(df.sparkSession)
    clip = column(samples)
    return add_columns(
        df, {"input_length": array_size(clip), "input_values": standardize(clip)}
    )


def augment_corpus(df: DataFrame, signal: str, key: str, seed: int) -> DataFrame:
    """Apply a random time mask and Gaussian noise to each signal, reproducibly across runs.

    Adds ``mask_start`` and ``mask_length``. Spectrograms (time steps x frequency channels) also get a frequency
    mask, recorded in ``band_start`` and ``band_length``. Random values depend only on the seed and the key.
    """
    data_type = df.schema[signal].dataType
    is_spectrogram = isinstance(data_type.elementType, ArrayType)
    clip_seed = seeded_hash(key, seed)

    def sample_span(name: str, extent: ColumnLike, limit: int) -> dict:
        length = least(
            pmod(xxhash64(clip_seed, lit(f"{name} length")), lit(limit)), extent
        )
        start = pmod(xxhash64(clip_seed, lit(f"{name} start")), extent - length + 1)
        return {
            f"{name}_start": start.cast("int"),
            f"{name}_length": length.cast("int"),
        }

    @arrow_udf("array<float>")
    def augment(clips: pa.Array, params: pa.Array) -> pa.Array:
        return _to_arrow_clips(
            _augment_clip(clip, *args)
            for clip, args in zip(iter_clips(clips), params.to_pylist())
        )

    ship_package(df.sparkSession)
    source = column(signal)
    spans = sample_span("mask", fill_null(array_size(source), 0), TIME_MASK_LIMIT)
    if not is_spectrogram:
        spans_df = add_columns(df, spans)
        return spans_df.withColumn(
            signal, augment(source, array(clip_seed, lit(1), *spans))
        )

    width = fill_null(array_size(get(source, 0)), 0)
    spans |= sample_span("band", width, FREQUENCY_MASK_LIMIT)
    flat_df = add_columns(df, spans).withColumn(
        "_flat", augment(flatten(source), array(clip_seed, width, *spans))
    )
    spectrogram = transform(
        source, lambda _, step: F.slice("_flat", step * width + 1, width)
    )
    return flat_df.withColumn(signal, spectrogram).drop("_flat")


def _augment_clip(
    clip: np.ndarray,
    seed: int,
    width: int,
    start: int,
    length: int,
    band_start: int = 0,
    band_length: int = 0,
) -> np.ndarray:
    frames = clip.reshape(-1, max(width, 1)).astype(np.float64)
    frames[start : start + length] = 0
    frames[:, band_start : band_start + band_length] = 0
    return frames.ravel() + np.random.default_rng(seed % 2**64).normal(
        0, NOISE_STD, frames.size
    )
