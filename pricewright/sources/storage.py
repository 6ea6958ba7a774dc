"""Path operations on any Hadoop-compatible file system. Existing files are never overwritten."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from typing import Any

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.sql import SparkSession

_CONCAT_CAPABILITY = "fs.capability.paths.concat"
_COPY_BUFFER_BYTES = 1 << 20


@dataclass(frozen=True)
class StoragePath:
    """A file or directory path, which need not exist. ``str`` returns a path Spark can read."""

    spark: SparkSession
    _file_system: JavaObject
    _path: JavaObject

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> StoragePath:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        return cls(spark, fs, fs.makeQualified(hadoop_path))

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> StoragePath:
        return self._at(self._path.suffix(f"/{name}"))

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def uri(self) -> str:
        """The fully qualified URI, which non-Hadoop code resolves to the same location."""
        return self._path.toUri().toASCIIString()

    def sibling(self, name: str) -> StoragePath:
        parent = self._path.getParent()
        if parent is None:
            raise ValueError(
                f"{self} is the root of its file system; name a path inside it"
            )
        return self._at(self.spark._jvm.org.apache.hadoop.fs.Path(parent, name))

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._path)

    def children(
        self, pattern: str = "*", last_first: bool = False
    ) -> Iterator[StoragePath]:
        """Yield entries matching a glob, sorted by name and fetched lazily from the JVM."""
        escaped_path = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", str(self))
        glob_path = self.spark._jvm.org.apache.hadoop.fs.Path(
            f"{escaped_path}/{pattern}"
        )
        statuses = self._file_system.globStatus(glob_path) or ()
        for index in range(len(statuses))[:: -1 if last_first else 1]:
            yield self._at(statuses[index].getPath())

    def size(self) -> dict[str, int]:
        """Return the recursive ``files`` count and total ``bytes`` for this path."""
        summary = self._file_system.getContentSummary(self._path)
        return {"files": summary.getFileCount(), "bytes": summary.getLength()}

    def read_start(self, n_bytes: int) -> bytes:
        with closing(self._file_system.open(self._path)) as stream:
            return bytes(stream.readNBytes(n_bytes))

    def read_json(self) -> Any:
        with closing(self._file_system.open(self._path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def write_bytes(self, content: bytes) -> None:
        with closing(self._file_system.create(self._path, False)) as stream:
            stream.write(content)

    def write_json(self, content: Any) -> None:
        """Create a JSON file atomically by writing a temporary file and renaming it."""
        temp_path = self.sibling(f"{self.name}.draft")
        temp_path.write_bytes(json.dumps(content).encode())
        temp_path.move_to(self)

    def write_joined(self, parts: Sequence[StoragePath]) -> None:
        """Concatenate the sibling files ``parts`` into a new file, possibly removing them.

        HDFS concatenates their blocks without reading them. On file systems without concat support,
        the bytes are streamed through a small buffer.
        """
        gateway = self.spark.sparkContext._gateway
        fs = self._file_system
        hadoop = gateway.jvm.org.apache.hadoop
        if is_instance_of(gateway, fs, hadoop.fs.ChecksumFileSystem):
            fs = fs.getRawFileSystem()
        supports_concat = fs.hasPathCapability(self._path, _CONCAT_CAPABILITY)
        with closing(fs.create(self._path, False)) as output_stream:
            for part in () if supports_concat else parts:
                with closing(fs.open(part._path)) as input_stream:
                    hadoop.io.IOUtils.copyBytes(
                        input_stream, output_stream, _COPY_BUFFER_BYTES
                    )
        if supports_concat:
            sources = gateway.new_array(hadoop.fs.Path, len(parts))
            sources[:] = [part._path for part in parts]
            fs.concat(self._path, sources)

    def move_to(self, target: StoragePath) -> None:
        if target.exists():
            raise FileExistsError(f"{target} is in the way of {self}")
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"{self} could not be renamed to {target}")

    def _at(self, path: JavaObject) -> StoragePath:
        return StoragePath(self.spark, self._file_system, path)
