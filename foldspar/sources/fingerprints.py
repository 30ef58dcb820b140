"""Short hashes of inputs and settings. Persisted results are reused only when their fingerprint matches."""

import dataclasses
import hashlib
import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.ml.param import Params
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, when, xxhash64

from foldspar.functions.columns import ColumnLike, column

_DIGEST_CHARACTERS = 24


def describe(settings: Any) -> Any:
    """Convert settings, including dataclasses and MLlib stages, to JSON values that are stable across sessions."""
    if isinstance(settings, Params):
        explicit_params = {
            param.name: settings.getOrDefault(param)
            for param in settings.params
            if settings.isSet(param)
        }
        return {type(settings).__name__: describe(explicit_params)}
    if dataclasses.is_dataclass(settings):
        return {type(settings).__name__: describe(dataclasses.asdict(settings))}
    if isinstance(settings, Mapping):
        return {str(name): describe(value) for name, value in settings.items()}
    if settings is None or isinstance(settings, str | int | float):
        return settings
    return [describe(value) for value in settings]


def fingerprint(*parts: Any) -> str:
    """Hash settings and other fingerprints into a single digest."""
    return hashlib.sha256(
        json.dumps(describe(parts), sort_keys=True).encode()
    ).hexdigest()[:_DIGEST_CHARACTERS]


def row_checksum(cols: Sequence[ColumnLike], where: Column | None = None) -> Column:
    """Build an aggregate checksum sensitive to values, rows and duplicates, but not to row order or partitioning."""
    row_hash = xxhash64(*[xxhash64(column(col).isNull(), column(col)) for col in cols])
    filtered_hash = row_hash if where is None else when(where, row_hash)
    return concat_ws(
        ":", count(filtered_hash), F.sum(filtered_hash.cast("decimal(20, 0)"))
    )


def rows_fingerprint(df: DataFrame) -> str:
    """Fingerprint a DataFrame's schema and content in a single pass."""
    return fingerprint(
        df.schema.simpleString(), df.agg(row_checksum(df.columns)).first()[0]
    )


def files_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Fingerprint the path, size and modification time of every file at or under ``paths`` without opening it."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return rows_fingerprint(files_df.select("path", "length", "modificationTime"))
