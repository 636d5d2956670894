"""Files of any format that tasks write to and read from a shared folder."""

from __future__ import annotations

import re
import uuid

from pyarrow import NativeFile, fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A task reads about this many bytes; less where cores would idle, but not less than the second value.
READ_BYTES = (64 << 20, 1 << 20)


def _located(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def open_new(folder: str, suffix: str) -> tuple[str, NativeFile]:
    """A new file for the running task, in the order of partitions.

    Each attempt of a task writes a file of its own.  Only rows of the attempt that
    Spark accepts name their file, so what a lost executor left is never read.
    """
    system, root = _located(folder)
    system.create_dir(root, recursive=True)
    name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", system.open_output_stream(f"{root}/{name}", compression=None)


def open_part(path: str) -> NativeFile:
    """A file to read at any place."""
    system, name = _located(path)
    return system.open_input_file(name)


def open_stream(path: str) -> NativeFile:
    """A file to read from start to end."""
    system, name = _located(path)
    return system.open_input_stream(name, compression=None)


def share_reads(index: DataFrame) -> DataFrame:
    """An index of ``file``, ``offset`` and ``length``, split by how much there is to read.

    An index is small beside its files, so Spark's own splits of it would leave
    the reading of many files to a few tasks.
    """
    total = index.agg(F.sum("length")).first()[0] or 0
    most, least = (-(-total // size) for size in READ_BYTES)
    tasks = max(1, most, min(least, index.sparkSession.sparkContext.defaultParallelism))
    return index.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
