"""Files that Spark tasks write themselves into a folder shared by all executors.

A file is written under a temporary name and then renamed, so a reader never sees half a file, and a
repeated task replaces its own file by an equal one.  The manifest names the files that count; it
is written last.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile, fs
from pyspark.sql import DataFrame

MANIFEST = "manifest.json"


def locate(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as a path or URI (local, HDFS, S3 or GCS)."""
    if re.match(r"file:/+", folder):
        folder = re.sub(r"^file:/+", "/", folder)
    return fs.FileSystem.from_uri(folder)


@contextmanager
def new_file(folder: str, name: str) -> Iterator[NativeFile]:
    """A file that appears as ``folder/name`` once it is complete."""
    system, path = locate(folder)
    draft = f"{path}/.{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(draft, compression=None) as out:
        yield out
    system.move(draft, f"{path}/{name}")


def commit(folder: str, files: DataFrame, **properties) -> None:
    """Write the manifest of ``files``, a table of one row per file with a ``name``."""
    rows = [r.asDict() for r in files.orderBy("name").toLocalIterator()]
    with new_file(folder, MANIFEST) as out:
        out.write(json.dumps({**properties, "files": rows}).encode())


def manifest(folder: str) -> dict:
    system, path = locate(folder)
    with system.open_input_stream(f"{path}/{MANIFEST}") as f:
        return json.loads(f.read())


def create(folder: str) -> None:
    system, path = locate(folder)
    system.create_dir(path, recursive=True)
