"""Store documents as compressed token ids that can be read one document at a time.

Every document's ids, ended by an end id, are one zstandard frame.  Frames use a
dictionary trained on the id arrays of some short documents, so short documents
compress well without their neighbours.  A file holds the hash of its dictionary,
then frames in ascending order of ``doc_id``; an index table tells each frame's place.

Defined results for unusual input:

* null and empty texts have the end id only;
* a text of any length is one frame, held in memory whole by the task that writes it;
* repeated rows are stored each; rows without an id come last;
* an empty table gives an empty index; other columns are not read.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arealens.llm.files import open_new, open_part, share_reads
from arealens.llm.words import Words, column_words
from arealens.session import new_run_dir, stage_table

END_ID = 1
#: The dictionary is trained on this many documents of at most this many characters.
#: It decides how small files get, not what is in them.
TRAINING_DOCS = 400
TRAINING_CHARS = 20_000
DICTIONARY_BYTES = 64 << 10

#: Bytes of words' ids that a worker process remembers, over all its tasks, before it starts anew.
_REMEMBERED_BYTES = 256 << 20
_ENTRY_BYTES = 150  # what Python takes to remember a word, besides its ids
_ROWS = 500


class Encoder:
    """Encodes whole columns of texts, looking each distinct word up once per run of rows.

    No token of the tokenizer spans white space, so the ids of a text are those of its
    words.  Words are told apart by 64-bit hashes.  Ids are little-endian, in two bytes
    where the vocabulary allows.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already share out the cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.end = np.array([END_ID], self.dtype).tobytes()
        self.known: dict[int, bytes] = {}
        self.held = 0

    def _learn(self, words: Words, hashes: list[int], firsts: np.ndarray) -> None:
        """Encode those of a run's distinct words that aren't known yet."""
        if self.held > _REMEMBERED_BYTES:
            self.known, self.held = {}, 0
        new = [(h, words.spell(k).decode()) for h, k in zip(hashes, firsts) if h not in self.known]
        found = self.tokenizer.encode_batch_fast([word for _, word in new], add_special_tokens=False)
        for (h, _), encoding in zip(new, found):
            self.known[h] = ids = np.array(encoding.ids, self.dtype).tobytes()
            self.held += len(ids) + _ENTRY_BYTES

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Each text's ids and the end id."""
        for words in column_words(texts, lower=False):
            distinct, firsts, word = np.unique(words.hashes, return_index=True, return_inverse=True)
            hashes = distinct.tolist()
            self._learn(words, hashes, firsts)
            each = [self.known[h] for h in hashes]
            every = np.frombuffer(b"".join(each), self.dtype)
            sizes = np.array([len(ids) // self.dtype.itemsize for ids in each], np.int64)
            begins, size = (np.cumsum(sizes) - sizes)[word], sizes[word]
            ends = np.concatenate([[0], np.cumsum(size)])
            ids = every[np.repeat(begins - ends[:-1], size) + np.arange(ends[-1])]
            cuts = ends[words.bounds]
            for lo, hi in zip(cuts[:-1], cuts[1:]):
                yield ids[lo:hi].tobytes() + self.end


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> Encoder:
    """The process's encoder: words that an earlier task encoded are still known."""
    return Encoder(path)


def train_dictionary(docs: DataFrame, tokenizer: str) -> bytes:
    """A zstandard dictionary from the id arrays of a bounded, fixed choice of documents."""
    short = docs.select("text").where(F.length("text") <= TRAINING_CHARS)
    chosen = short.select(F.xxhash64("text").alias("place")).distinct().orderBy("place").limit(TRAINING_DOCS)
    last = chosen.agg(F.max("place")).first()[0]
    rows = short.where(F.xxhash64("text") <= (last or 0)).distinct().orderBy("text").collect()
    samples = list(Encoder(tokenizer).encode(pa.array([r.text for r in rows], pa.string())))
    if len(samples) < TRAINING_DOCS:  # too few to train on: the samples themselves serve
        return b"".join(samples)[-DICTIONARY_BYTES:] or bytes(8)
    return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()


_INDEX = "file string, dtype string, doc_id bigint, offset bigint, length bigint, n_tokens bigint, before bigint"


def _write(folder: str, tokenizer: str, dictionary: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, path = shared_encoder(tokenizer), None
        shared = zstandard.ZstdCompressionDict(dictionary)
        frames = zstandard.ZstdCompressor(level=3, dict_data=shared)
        before = 0
        for batch in batches:
            for lo in range(0, batch.num_rows, _ROWS):
                part = batch.slice(lo, _ROWS)
                if path is None:
                    path, out = open_new(folder, ".ids")
                    out.write(hashlib.sha256(dictionary).digest())
                rows = []
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1))):
                    frame, n = frames.compress(ids), len(ids) // encoder.dtype.itemsize
                    rows.append((path, encoder.dtype.str, doc_id, out.tell(), len(frame), n, before))
                    out.write(frame)
                    before += n
                names = [field.split()[0] for field in _INDEX.split(", ")]
                types = [pa.string()] * 2 + [pa.int64()] * 5
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(columns, names=names)
        if path is not None:
            out.close()

    return run


def write_token_files(docs: DataFrame, tokenizer: str, dictionary: bytes) -> DataFrame:
    """Write all texts; return the index, with the ids before each document as ``start``."""
    spark = docs.sparkSession
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    ordered = texts.repartitionByRange(*order).sortWithinPartitions(*order)
    writer = _write(new_run_dir(spark, "token-files"), tokenizer, dictionary)
    index = stage_table(spark, ordered.mapInArrow(writer, _INDEX), "token-index")
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("file_tokens"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("file_tokens").over(earlier), F.lit(0)).alias("file_start"))
    return index.join(files, "file").withColumn("start", F.col("file_start") + F.col("before"))


def _read(dictionary: bytes):
    expected = hashlib.sha256(dictionary).digest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        path, file = None, None
        for batch in batches:
            ids = []
            for row in batch.select(["file", "dtype", "offset", "length"]).to_pylist():
                if row["file"] != path:
                    path, file = row["file"], open_part(row["file"])
                    if file.read(32) != expected:
                        raise ValueError(f"{path} was written with another dictionary")
                file.seek(row["offset"])
                own = np.frombuffer(frames.decompress(file.read(row["length"])), row["dtype"])
                ids.append(own.astype("<u4").tobytes())
                if len(ids) == _ROWS:
                    yield _rows(batch, ids)
                    batch, ids = batch.slice(_ROWS), []
            yield _rows(batch, ids)

    return run


def _rows(batch: pa.RecordBatch, ids: list[bytes]) -> pa.RecordBatch:
    done = batch.slice(0, len(ids))
    columns = [done.column("doc_id"), done.column("start"), pa.array(ids, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "ids"])


def read_token_files(index: DataFrame, dictionary: bytes) -> DataFrame:
    """The indexed documents' ids as little-endian unsigned 32-bit integers.

    Any selection of the index's rows reads just those documents.
    """
    rows = share_reads(index.select("file", "dtype", "offset", "length", "doc_id", "start"))
    return rows.mapInArrow(_read(dictionary), "doc_id bigint, start bigint, ids binary")


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the documents table as token files and sum up what they hold."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    dictionary = train_dictionary(docs, tokenizer)
    stored = read_token_files(write_token_files(docs, tokenizer, dictionary), dictionary)
    n_tokens = F.expr("octet_length(ids) div 4").cast("bigint")
    return stored.select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
