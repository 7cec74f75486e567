"""Binary files in the shared work folder, written and read by tasks.

A task gives every file a new name and reports it; only reported names are read
later. So a task that is lost or runs twice leaves at most unread files behind.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Names that Spark gives to stores which the file library knows by another.
SCHEMES = {"s3a": "s3", "s3n": "s3", "abfss": "abfs"}


def known_uri(name: str) -> str:
    """``name`` with the scheme that the file library knows; a plain path stays as it is."""
    scheme, colon, rest = name.partition("://")
    return f"{SCHEMES.get(scheme, scheme)}://{rest}" if colon else name


def _store(name: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(known_uri(name))


def checked_folder(folder: str) -> str:
    """``folder``, or an error before any work is done if tasks could not write files there."""
    try:
        _store(folder)
    except (ValueError, NotImplementedError) as error:
        raise ValueError(f"binary files can't be written to {folder}: {error}") from error
    return folder


def one_task_each(files: DataFrame) -> DataFrame:
    """A table of file names dealt out so that about every file is read by a task of its own.

    The number of partitions is given, because adaptive execution would put such a small table into one.
    """
    return files.repartitionByRange(max(1, files.count()), F.col("name"))


def write_new(folder: str, suffix: str, data: bytes) -> str:
    """Write ``data`` under a new name in ``folder`` (a path or URI) and return the full name."""
    store, path = _store(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    with store.open_output_stream(f"{path}/{name}", compression=None) as out:
        out.write(data)
    return f"{folder}/{name}"


def read_whole(name: str) -> bytes:
    store, path = _store(name)
    with store.open_input_file(path) as file:
        return file.read()


def read_range(name: str, start: int, size: int) -> bytes:
    """``size`` bytes from ``start``; a negative start counts from the end of the file."""
    store, path = _store(name)
    with store.open_input_file(path) as file:
        return file.read_at(size, start if start >= 0 else file.size() + start)
