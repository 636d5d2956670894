"""Make web archives that are one gzip stream readable record by record.

Some writers compress a whole WARC file as a single stream, so reading its last
record means inflating everything before it.  The normaliser inflates each file once,
from start to end, writes every record as a gzip member of its own, and notes the
members' places in a sidecar index beside the new file and in a table.

Defined results for unusual input:

* a null payload is empty; payloads under 100 bytes are never replaced by revisits;
* of equal payloads the smallest page id keeps the body; repeated rows of that id all
  do, and rows without an id never serve as the original of another;
* a payload of any length is one record, held in memory whole by the task that copies it;
* an empty table gives no archive and an empty index.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import IO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arealens.llm.files import open_new, open_part, open_stream, share_reads
from arealens.session import new_run_dir, stage_table

#: Shorter payloads are stored again rather than referred to.
MIN_REVISIT_BYTES = 100
_PIECE = 1 << 20


def mark_revisits(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``payload``, its size and digest, and what it ``refers_to``.

    Only digests that occur twice are joined back, so pages are not shuffled unless
    those are very many.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    pages = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), payload.alias("payload"))
    pages = pages.withColumn("payload_bytes", F.octet_length("payload").cast("bigint"))
    pages = pages.withColumn("payload_digest", F.sha2("payload", 256))
    large = pages.where(F.col("payload_bytes") >= MIN_REVISIT_BYTES).groupBy("payload_digest")
    firsts = large.agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    firsts = stage_table(pages.sparkSession, firsts, "repeated-payloads")
    other = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    return pages.join(firsts, "payload_digest", "left").withColumn("refers_to", other).drop("first_id")


def record_bytes(row: dict) -> bytes:
    """A WARC record: the page's payload, or for a revisit only what it refers to."""
    body = row["payload"] if row["refers_to"] is None else b""
    url = (row["url"] or "").replace("\r", "%0D").replace("\n", "%0A")
    headers = {
        "WARC-Type": "response" if row["refers_to"] is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if row['page_id'] is None else row['page_id']}>",
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{row['payload_digest']}",
        "X-Payload-Length": row["payload_bytes"],
    }
    if row["refers_to"] is not None:
        headers["WARC-Refers-To"] = f"<urn:page:{row['refers_to']}>"
    headers["Content-Length"] = len(body)
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.0\r\n{lines}\r\n".encode() + body + b"\r\n\r\n"


def _inflate(file: IO[bytes]) -> Iterator[bytes]:
    """The content of a gzip file of one or more members, in pieces of bounded size."""
    stream = zlib.decompressobj(31)
    while data := file.read(_PIECE):
        while data:
            yield stream.decompress(data, _PIECE)
            data = stream.unconsumed_tail
            if stream.eof:
                data, stream = stream.unused_data, zlib.decompressobj(31)
    yield stream.flush()


def split_records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and whole bytes of each WARC record in a stream."""
    held = bytearray()

    def fill(until: int) -> bool:
        while len(held) < until:
            piece = next(pieces, None)
            if piece is None:
                return False
            held.extend(piece)
        return True

    while True:
        seen = 0
        while (end := held.find(b"\r\n\r\n", max(seen - 3, 0))) < 0:
            seen = len(held)
            if not fill(seen + 1):
                if held.strip():
                    raise ValueError("the archive ends inside a record's headers")
                return
        lines = held[:end].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}
        size = end + 4 + int(headers["content-length"]) + 4
        if not fill(size):
            raise ValueError("the archive ends inside a record")
        yield headers, bytes(held[:size])
        del held[:size]


_INDEX = "file string, offset bigint, length bigint, record_id string"


def _normalise(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for source in (path for batch in batches for path in batch.column(0).to_pylist()):
            path, out = open_new(folder, ".warc.gz")
            index_path, sidecar = open_new(folder, ".index")
            sidecar.write(f"{path}\n".encode())
            rows = []
            with open_stream(source) as file:
                for headers, record in split_records(_inflate(file)):
                    member = zlib.compress(record, 6, 31)
                    rows.append((path, out.tell(), len(member), headers.get("warc-record-id")))
                    sidecar.write("{1}\t{2}\t{3}\n".format(*rows[-1]).encode())
                    out.write(member)
                    if len(rows) == 1000:
                        yield _index_rows(rows)
                        rows = []
            out.close()
            sidecar.close()
            yield _index_rows(rows)

    return run


def _index_rows(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.string(), pa.int64(), pa.int64(), pa.string()]
    columns = [pa.array([row[k] for row in rows], t) for k, t in enumerate(types)]
    return pa.RecordBatch.from_arrays(columns, names=["file", "offset", "length", "record_id"])


def normalise_archives(archives: DataFrame) -> DataFrame:
    """Rewrite the archives in column ``file``; return the index of all new members.

    One task reads one archive at a time, as a gzip stream can't be entered midway.
    """
    spark = archives.sparkSession
    files = stage_table(spark, archives.select("file").distinct(), "archive-files")
    tasks = max(files.count(), 1)  # a given number, so that Spark doesn't merge the few short rows
    writer = _normalise(new_run_dir(spark, "web-archives"))
    return stage_table(spark, files.repartition(tasks).mapInArrow(writer, _INDEX), "web-archive-index")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    path, file = None, None
    for batch in batches:
        for lo in range(0, batch.num_rows, 500):
            rows = []
            for row in batch.slice(lo, 500).to_pylist():
                if row["file"] != path:
                    path, file = row["file"], open_part(row["file"])
                file.seek(row["offset"])
                headers, record = next(split_records(iter([zlib.decompress(file.read(row["length"]), 31)])))
                body = record[len(record) - 4 - int(headers["content-length"]) : -4]
                rows.append((list(headers.items()), body))
            headers, bodies = zip(*rows)
            kind = pa.map_(pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array(headers, kind), pa.array(bodies, pa.binary())], names=["headers", "payload"]
            )


def read_records(index: DataFrame) -> DataFrame:
    """Headers, by lower-case name, and payload of the indexed records, and of no others."""
    rows = share_reads(index.select("file", "offset", "length"))
    return rows.mapInArrow(_read, "headers map<string,string>, payload binary")


def archived_pages(records: DataFrame) -> DataFrame:
    """What each record tells of its page; responses are measured on their payload."""
    page = lambda header: F.regexp_extract(F.element_at("headers", header), r"page:(-?\d+)", 1)
    number = lambda text: F.when(text != "", text).cast("bigint")
    kind = F.element_at("headers", "warc-type")
    told = F.element_at("headers", "x-payload-length").cast("bigint")
    digest = F.regexp_replace(F.element_at("headers", "warc-payload-digest"), "^sha256:", "")
    is_response = kind == "response"
    return records.select(
        number(page("warc-record-id")).alias("page_id"),
        F.when(is_response, F.octet_length("payload").cast("bigint")).otherwise(told).alias("payload_bytes"),
        F.when(is_response, F.sha2("payload", 256)).otherwise(digest).alias("payload_digest"),
        kind.alias("record_type"),
        number(page("warc-refers-to")).alias("refers_to"),
    )
