"""Executor-side reads from shared storage, for side inputs that are too large to pass through the driver.

Paths must be fully qualified URIs, as returned by ``storage.qualify_path``, on a file system that Arrow supports:
a shared mount, HDFS, S3 or GCS.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs

_READ_BUFFER_BYTES = 1 << 20


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to an Arrow file system and a path within it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def stream_table(uri: str, batch_rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """Yield record batches from a Spark-written Parquet table in deterministic order."""
    file_system, folder = locate(uri)
    file_infos = file_system.get_file_info(fs.FileSelector(folder))
    for path in sorted(info.path for info in file_infos if info.extension == "parquet"):
        with pq.ParquetFile(
            path,
            filesystem=file_system,
            buffer_size=_READ_BUFFER_BYTES,
            pre_buffer=False,
        ) as reader:
            yield from reader.iter_batches(batch_rows, use_threads=False)
