"""Read large JSON arrays in parallel, many tasks to a file.

Spark splits text, not JSON: here the text is read in pieces that end at closing braces.
Whether a brace counts depends on all quotes before it, so each chunk of text is first
summed up by its quotes and braces.  Sums over these few numbers tell in which state
every chunk begins, and then each is cut into records by itself.  Records that cross
from one chunk to the next are put together at the end.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arealens.session import stage_table

CHUNK_BYTES = 1 << 20
#: A task cuts about so many chunks, since all of them may be in its memory at once.
TASK_CHUNKS = 32

_FILE = ["path", "file_name", "file_time"]
_PLACE = ["path", "block", "number"]


def _braces(chunk: bytes, quoted: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Places of the braces that aren't in a string, 1 or -1 for each, and whether a string is open at the end."""
    data = np.frombuffer(re.sub(rb"\\.", b"  ", chunk, flags=re.DOTALL), np.uint8)
    inside = (np.cumsum(data == ord('"')) + quoted) % 2
    at = np.flatnonzero(((data == ord("{")) | (data == ord("}"))) & (inside == 0))
    return at, np.where(data[at] == ord("{"), 1, -1), int(inside[-1]) if len(inside) else quoted


_CHUNK_NAMES = [*_FILE, "block", "number", "chunk", "flips", "plain", "quoted"]
_CHUNK = "path string, file_name string, file_time timestamp, block bigint, number bigint, chunk binary, flips bigint, plain bigint, quoted bigint"


def _chunks(chunk_bytes: int):
    """Join pieces to chunks; tell how quotes and braces change the state, from outside and inside a string."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, place, held, size = None, None, [], 0

        def chunk() -> pa.RecordBatch:
            text = b"".join(held)
            (_, plain, flips), (_, quoted, _) = _braces(text, 0), _braces(text, 1)
            row = (*place, text, flips, int(plain.sum()), int(quoted.sum()))
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, schema)], names=_CHUNK_NAMES)

        for batch in batches:
            schema = [*batch.schema.types[1:], pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            for piece, *file in zip(*(column.to_pylist() for column in batch.columns)):
                new = place is None or list(place[:-1]) != file
                if held and (new or size > chunk_bytes):
                    yield chunk()
                    place, held, size = (*place[:-1], place[-1] + 1), [], 0
                if new:
                    place = (*file, 0)
                begins = new and file[-1] == 0
                held.append(piece if begins else b"}" + piece)
                size += len(piece) + 1
        if held:
            yield chunk()

    return run


def _cut(chunk: bytes, inside: int, depth: int) -> Iterator[tuple[str, bytes]]:
    """A chunk's records: ``whole`` ones, the ``rest`` of an earlier one, and a ``begun`` one."""
    at, steps, _ = _braces(chunk, inside)
    after = depth + np.cumsum(steps)
    if (after < 0).any():
        raise ValueError("a JSON file has a closing brace too many")
    begins = at[(after == 1) & (steps == 1)].tolist()
    ends = (at[after == 0] + 1).tolist()
    if depth:
        yield "rest", chunk[: ends[0]] if ends else chunk
    for begin, end in zip(begins, ends[1:] if depth else ends):
        yield "whole", chunk[begin:end]
    if len(begins) + bool(depth) > len(ends):
        if begins:
            yield "begun", chunk[begins[-1] :]
    # between records stand commas, around them all the array's brackets
    gaps = list(zip(ends if depth else [0, *ends], [*begins, len(chunk)]))
    for begin, end in gaps:
        expected = (b"[" if begin == 0 else b"") + (b"]" if end == len(chunk) else b"")
        if b"".join(chunk[begin:end].split()) != (expected or b","):
            raise ValueError(f"a JSON file is not an array of objects: {chunk[begin:end][:80]!r}")


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1)
            found = list(_cut(*(row.column(name)[0].as_py() for name in ("chunk", "inside", "depth"))))
            if found:
                same = row.select([*_FILE, "block", "number"]).take(pa.array([0] * len(found)))
                kinds, texts = zip(*found)
                columns = [*same.columns, pa.array(kinds), pa.array([t.decode() for t in texts], pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=[*same.schema.names, "kind", "record"])


def read_record_texts(spark: SparkSession, paths: list[str], more_than: int) -> DataFrame:
    """Each record's text, ``file_name`` and ``file_time``, of those files that have more bytes than that.

    Files are UTF-8 and hold one array of objects; anything else stops the read.
    """
    meta = F.col("_metadata")
    large = spark.read.option("lineSep", "}").text(paths).where(meta["file_size"] > more_than)
    pieces = large.select(
        F.col("value").cast("binary"), meta["file_path"].alias("path"), F.url_decode(meta["file_name"]).alias("file_name"),
        meta["file_modification_time"].alias("file_time"), meta["file_block_start"].alias("block"),
    )
    chunks = stage_table(spark, pieces.mapInArrow(_chunks(CHUNK_BYTES), _CHUNK), "json-chunks")
    earlier = Window.partitionBy("path").orderBy("block", "number").rowsBetween(Window.unboundedPreceding, -1)
    states = chunks.select(*_PLACE, "flips", "plain", "quoted")
    states = states.withColumn("inside", F.coalesce(F.sum("flips").over(earlier), F.lit(0)) % 2)
    change = F.when(F.col("inside") == 0, F.col("plain")).otherwise(F.col("quoted"))
    states = states.withColumn("change", change).withColumn("depth", F.coalesce(F.sum("change").over(earlier), F.lit(0)))
    texts = chunks.select(*_FILE, "block", "number", "chunk").repartition(1 + chunks.count() // TASK_CHUNKS, *_PLACE)
    known = texts.join(states.select(*_PLACE, "inside", "depth"), _PLACE)
    schema = "path string, file_name string, file_time timestamp, block bigint, number bigint, kind string, record string"
    known = known.select(*_FILE, "block", "number", "chunk", "inside", "depth")
    records = stage_table(spark, known.mapInArrow(_records, schema), "json-records")

    begun = F.col("kind") == "begun"
    order = Window.partitionBy("path").orderBy("block", "number", begun)
    parts = records.where("kind <> 'whole'").withColumn("nth", F.sum(begun.cast("int")).over(order))
    part = F.struct("block", "number", begun.alias("later"), "record")
    texts = F.transform(F.array_sort(F.collect_list(part)), lambda p: p["record"])
    # a record's rest comes after its beginning, and before the next one's
    joined = parts.groupBy(*_FILE, "nth").agg(F.array_join(texts, "").alias("record"))
    names = ["record", "file_name", "file_time"]
    return records.where("kind = 'whole'").select(*names).union(joined.select(*names))
