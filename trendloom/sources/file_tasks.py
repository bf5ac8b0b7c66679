"""Executor-side Python file I/O for operations Spark's writers do not support, such as setting exact file names."""

import posixpath
import sys
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class FileSystemClient:
    """Opens fully qualified Hadoop paths, caching one connection per host or bucket."""

    def __init__(self):
        self._connections = {}

    def open(self, path: str) -> pa.NativeFile:
        filesystem, file_path = self._locate(path)
        return filesystem.open_input_file(file_path)

    def create(self, path: str) -> pa.NativeFile:
        filesystem, file_path = self._locate(path)
        filesystem.create_dir(posixpath.dirname(file_path))
        return filesystem.open_output_stream(
            file_path, compression=None, buffer_size=1 << 16
        )

    def _locate(self, path: str) -> tuple[fs.FileSystem, str]:
        scheme, _, rest = path.partition(":")
        host, _, relative_path = (
            rest[2:].partition("/") if rest.startswith("//") else ("", "", rest[1:])
        )
        base_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{quote(host, ':@')}/"
        if base_uri not in self._connections:
            self._connections[base_uri] = fs.FileSystem.from_uri(base_uri)
        filesystem, root = self._connections[base_uri]
        return filesystem, posixpath.join(root, relative_path)


def write_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write each (path, content) row to a file and yield the paths. Retries are idempotent."""
    client = FileSystemClient()
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            with client.create(path) as file:
                file.write(content.as_buffer())
        yield batch.select(["path"])


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
