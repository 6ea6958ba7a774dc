"""Named arrays stored as Arrow IPC files on shared storage, for tasks to write and memory-map."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop URI to a PyArrow filesystem and path, for use inside a task."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def write_arrays(uri: str, arrays: dict[str, np.ndarray | pa.Array]) -> int:
    """Write ``arrays``, which may differ in length, and return their total size in bytes.

    The write is atomic, so a retried task can safely repeat it.
    """
    columns = [
        pa.LargeListArray.from_arrays([0, len(array)], array)
        for array in arrays.values()
    ]
    batch = pa.record_batch(columns, list(arrays))
    file_system, path = resolve_filesystem(uri)
    temp_path = f"{path}.{uuid.uuid4().hex}.tmp"
    file_system.create_dir(path.rpartition("/")[0])
    with file_system.open_output_stream(temp_path) as sink:
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write(batch)
    file_system.move(temp_path, path)
    return batch.nbytes


def read_arrays(uri: str) -> dict[str, pa.Array]:
    """Memory-map a file's arrays, falling back to a regular read on non-local filesystems."""
    file_system, path = resolve_filesystem(uri)
    is_local = isinstance(file_system, fs.LocalFileSystem)
    with (
        pa.memory_map(path) if is_local else file_system.open_input_file(path)
    ) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch[name].values for name in batch.column_names}
