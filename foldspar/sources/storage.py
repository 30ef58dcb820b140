"""Shared storage utilities for checkpoints, temporary directories, materialized stages and small fitted state.

Paths are resolved through the Hadoop FileSystem API, so any storage Spark can read is supported. Nothing here
deletes or overwrites data: writing to an existing path raises an error.
"""

import io
import json
import logging
import posixpath
import tempfile
import uuid
import zipfile
from collections.abc import Callable
from pathlib import Path
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from foldspar.functions.columns import column

logger = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_PACKAGE_ROOT = Path(__file__).resolve().parents[1]
_shipped_to: set[str] = set()
_ship_lock = Lock()


def join(folder: str, *names: str) -> str:
    """Join path segments onto ``folder``, which may be a path or a URI."""
    return posixpath.join(folder, *names)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically by writing to a hidden temporary path and renaming it."""
    file_system, target_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(target_path):
        raise FileExistsError(path)
    _, temp_path = _resolve_hadoop_path(
        spark, new_attempt_path(posixpath.dirname(path), "_draft")
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not file_system.rename(temp_path, target_path):
        raise OSError(f"could not publish {path}")


def write_json(spark: SparkSession, path: str, state: Any) -> None:
    """Write small fitted state, such as model parameters, as JSON."""
    write_bytes(spark, path, json.dumps(state).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON file written by ``write_json``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). It may be left unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="foldspar-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def new_attempt_path(folder: str, name: str = "attempt") -> str:
    """Return a unique path under ``folder`` that no previous run, complete or not, has used."""
    return join(folder, f"{name}-{uuid.uuid4().hex}")


def output_folder(
    spark: SparkSession, output_dir: str | None, name: str, resume: bool = False
) -> str:
    """Resolve a job's output directory, defaulting to a new path under the checkpoint directory.

    Fails fast if ``output_dir`` is not empty, unless ``resume`` is set.
    """
    if output_dir is None:
        output_dir = new_attempt_path(join(get_checkpoint_dir(spark), "foldspar"), name)
    elif not resume and list_names(spark, output_dir):
        raise FileExistsError(f"the output folder {output_dir} is not empty")
    logger.info("%s writes to %s", name, output_dir)
    return str(output_dir)


def load_stage(
    spark: SparkSession, folder: str, name: str = "attempt"
) -> DataFrame | None:
    """Load a table committed to a ``new_attempt_path(folder, name)``, or return None if there is none."""
    for attempt in list_names(spark, folder):
        if attempt.rpartition("-")[0] == name and exists(
            spark, join(folder, attempt, "_SUCCESS")
        ):
            return spark.read.parquet(join(folder, attempt))
    return None


def materialize(
    spark: SparkSession, folder: str, build: Callable[[], DataFrame], fingerprint: str
) -> DataFrame:
    """Load the stage in ``folder`` that matches ``fingerprint``, building and saving it first if needed.

    The fingerprint identifies the inputs and settings and is part of the table's name, so a change builds a new
    table alongside the old one. Attempts without a ``_SUCCESS`` marker, such as partial writes, are ignored.
    """
    name = f"attempt-{fingerprint}"
    existing_df = load_stage(spark, folder, name)
    return (
        save_table(build(), new_attempt_path(folder, name))
        if existing_df is None
        else existing_df
    )


def save_table(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Write a new Parquet table and read it back so that downstream steps do not recompute it."""
    df.write.parquet(path, partitionBy=partition_by, compression=compression)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(*map(column, df.columns))
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers. Repeated calls are no-ops."""
    sc = spark.sparkContext
    with _ship_lock:
        # A package imported from an archive was already distributed to the workers via --py-files.
        if sc.applicationId in _shipped_to or not _PACKAGE_ROOT.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in sorted(_PACKAGE_ROOT.rglob("*.py")):
                archive.writestr(
                    source.relative_to(_PACKAGE_ROOT.parent).as_posix(),
                    source.read_bytes(),
                )
        path = (
            new_attempt_path(join(get_checkpoint_dir(spark), "foldspar"), "package")
            + ".zip"
        )
        write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(qualify_path(spark, path))
        _shipped_to.add(sc.applicationId)
