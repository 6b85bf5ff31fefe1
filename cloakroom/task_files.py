"""File system access from Spark tasks, for per-file processing.

Uses Arrow file systems because they treat file names literally. Spark's readers skip names that start with
``_`` or ``.``, reject names containing a colon, and fail the whole read if a single file is unreadable.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOCK_BYTES = 1 << 20


def relative_path(*segments: Column | str) -> Column:
    """Join ``segments`` into a normalized path. Return null if it is empty or has a ``..`` part (path traversal)."""
    parts = F.array_remove(
        F.array_remove(F.split(F.concat_ws("/", *segments), "/"), ""), "."
    )
    return F.when(
        (F.size(parts) > 0) & ~F.array_contains(parts, ".."), F.array_join(parts, "/")
    )


def spread(files_df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a file listing across all cores. AQE would otherwise coalesce such small data into one task."""
    return files_df.repartition(
        files_df.sparkSession.sparkContext.defaultParallelism, *keys
    )


@dataclass(frozen=True)
class TaskFolder:
    """File operations on the directory at ``uri``. All file names are relative to it."""

    uri: str

    def exists(self, name: str) -> bool:
        return self._system.get_file_info(self._path(name)).type != fs.FileType.NotFound

    def parts(self, name: str) -> list[fs.FileInfo]:
        """List the parts of ``name``: the file itself, a directory's sorted non-hidden entries, or none if missing."""
        file_info = self._system.get_file_info(self._path(name))
        if file_info.type != fs.FileType.Directory:
            return [] if file_info.type == fs.FileType.NotFound else [file_info]
        entries = sorted(
            self._system.get_file_info(fs.FileSelector(file_info.path)),
            key=lambda part: part.path,
        )
        return [part for part in entries if not part.base_name.startswith(("_", "."))]

    def blocks(
        self,
        parts: Sequence[fs.FileInfo],
        offset: int = 0,
        compression: str | None = None,
    ) -> Iterator[bytes]:
        """Yield the concatenated contents of ``parts`` in blocks, starting at byte ``offset``."""
        for part in parts:
            if offset < part.size:
                with self._system.open_input_file(part.path) as file:
                    file.seek(offset)
                    stream = (
                        pa.CompressedInputStream(file, compression)
                        if compression
                        else file
                    )
                    while block := stream.read(_BLOCK_BYTES):
                        yield block
            offset = max(0, offset - part.size)

    def write(self, name: str, blocks: Iterable[bytes]) -> None:
        self._system.create_dir(posixpath.dirname(self._path(name)))
        with self._system.open_output_stream(
            self._path(name), compression=None
        ) as stream:
            for block in blocks:
                stream.write(block)

    def move(self, name: str, target: str) -> None:
        self._system.create_dir(posixpath.dirname(self._path(target)))
        self._system.move(self._path(name), self._path(target))

    def _path(self, name: str) -> str:
        return posixpath.join(self._resolved[1], name)

    @property
    def _system(self) -> fs.FileSystem:
        return self._resolved[0]

    @cached_property
    def _resolved(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.uri)
