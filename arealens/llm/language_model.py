"""Score texts with a word-pair language model smoothed by deleted interpolation.

A word's probability after another mixes three estimates: how often it follows that
word, how often it occurs at all, and one over the vocabulary.  The mixture weights
depend on how often the context was seen, in buckets of powers of two.  They are
learned by expectation-maximisation on the counts of a part of the training texts
that is held back while the estimates are counted; the final model counts all.

Texts are worked on in chunks of a few million words.  A chunk sends its distinct
words and word pairs, as sorted 64-bit hashes, to the partitions that add up their
counts over the corpus, and gets the totals back in the same order.  So a frequent
word costs one entry per chunk, and no vocabulary has to fit into one process.

Defined results for unusual input:

* null and empty texts consist of the end of a text only;
* documents without an id belong to the training texts; repeated rows count as often
  as they occur and get equal scores;
* without any training text, every word has the same probability;
* an empty table gives an empty result; other columns are not read.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arealens.llm.words import column_words, mix, shingles
from arealens.session import stage_table

CHUNK_WORDS = 2_500_000
FOLDS = 5
#: Texts of this fold are scored only; the weights are learned on those of the next.
SCORED_FOLD = 1
TUNING_FOLD = 2
ROUNDS = 50

_END = mix(np.array([0x1F83D9ABFB41BD6B], dtype=np.uint64))
_STEPS = 8  # cells per doubling of a probability, in the table that weights are learned from


def pack(values: np.ndarray) -> bytes:
    """Integers compressed byte by byte of equal significance."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return zstandard.compress(planes.tobytes(), 1)


def unpack(data: pa.Scalar) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data.as_buffer()), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def _pack_sorted(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_sorted(data: pa.Scalar) -> np.ndarray:
    return np.cumsum(unpack(data), dtype=np.uint64)


_CHUNK = (
    "chunk bigint, tuning boolean, ids array<bigint>, folds array<int>, sizes array<int>, "
    "words binary, tokens binary"
)


def _close_chunk(number: int, tuning: bool, docs: list[tuple], tokens: list[np.ndarray]) -> pa.RecordBatch:
    words, at, n = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
    frequent = np.argsort(-n, kind="stable")  # small numbers for frequent words take less room
    rank = np.empty(len(words), dtype=np.int64)
    rank[frequent] = np.arange(len(words))
    ids, folds, sizes = zip(*docs)
    return pa.RecordBatch.from_arrays(
        [
            pa.array([(TaskContext.get().partitionId() << 32) + number]),
            pa.array([tuning]),
            pa.array([ids], pa.list_(pa.int64())),
            pa.array([folds], pa.list_(pa.int32())),
            pa.array([sizes], pa.list_(pa.int32())),
            pa.array([pack(words[frequent])]),
            pa.array([pack(rank[at])]),
        ],
        names=["chunk", "tuning", "ids", "folds", "sizes", "words", "tokens"],
    )


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tuning texts and all others in chunks of their own."""
    open_docs: dict[bool, list] = {True: [], False: []}
    open_tokens: dict[bool, list] = {True: [], False: []}
    number = 0
    for batch in batches:
        ids, folds = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for part in column_words(batch.column(2)):
            for k, (lo, hi) in enumerate(zip(part.bounds[:-1], part.bounds[1:]), part.first):
                tuning = folds[k] == TUNING_FOLD
                open_docs[tuning].append((ids[k], folds[k], hi - lo + 1))
                open_tokens[tuning] += [part.hashes[lo:hi], _END]
            for tuning, tokens in open_tokens.items():
                if sum(size for _, _, size in open_docs[tuning]) >= CHUNK_WORDS:
                    yield _close_chunk(number, tuning, open_docs[tuning], tokens)
                    open_docs[tuning], open_tokens[tuning], number = [], [], number + 1
    for tuning, docs in open_docs.items():
        if docs:
            yield _close_chunk(number, tuning, docs, open_tokens[tuning])
            number += 1


class Chunk(NamedTuple):
    """A chunk's tokens as places among its distinct words and word pairs."""

    ids: list
    folds: np.ndarray  # by document
    sizes: np.ndarray  # by document
    word: np.ndarray  # by token, as are the next two
    context: np.ndarray
    pair: np.ndarray
    keys: np.ndarray  # hashes of words, then of pairs, sorted
    order: np.ndarray  # what sorted them

    @property
    def token_folds(self) -> np.ndarray:
        return np.repeat(self.folds, self.sizes)


def _open_chunk(row: dict) -> Chunk:
    words = unpack(row["words"])
    word = unpack(row["tokens"]).astype(np.int64)
    # a text begins after the end of the one before it, and the first after the last
    context = np.roll(word, 1)
    pairs, pair = np.unique(shingles(np.append(words[word[-1:]], words[word]), 2), return_inverse=True)
    keys = np.concatenate([words, pairs])
    order = np.argsort(keys, kind="stable")
    folds, sizes = (np.array(row[k].as_py(), dtype=np.int64) for k in ("folds", "sizes"))
    return Chunk(row["ids"].as_py(), folds, sizes, word, context, pair, keys[order], order)


def _rows(batch: pa.RecordBatch | pa.Table) -> Iterator[dict]:
    for k in range(batch.num_rows):
        yield {name: batch.column(name)[k] for name in batch.schema.names}


def _send_counts(partitions: int):
    """A chunk's counts of words and pairs in fitting and tuning texts, by range of hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["part", "chunk", "keys", "fitted", "tuned"]
        for row in (row for batch in batches for row in _rows(batch)):
            chunk = _open_chunk(row)
            n_words = len(unpack(row["words"]))
            counts = []
            for mask in _training_masks(chunk.token_folds):
                words = np.bincount(chunk.word[mask], minlength=n_words)
                pairs = np.bincount(chunk.pair[mask], minlength=len(chunk.keys) - n_words)
                counts.append(np.concatenate([words, pairs])[chunk.order])
            cuts = _range_cuts(chunk.keys, partitions)
            for part, (lo, hi) in enumerate(zip(cuts, cuts[1:])):
                if lo < hi:
                    blobs = [_pack_sorted(chunk.keys[lo:hi]), *(pack(c[lo:hi]) for c in counts)]
                    yield pa.RecordBatch.from_pydict(
                        dict(zip(names, [[part], [row["chunk"].as_py()], *([b] for b in blobs)]))
                    )

    return run


def _training_masks(folds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (folds != SCORED_FOLD) & (folds != TUNING_FOLD), folds == TUNING_FOLD


def _range_cuts(keys: np.ndarray, partitions: int) -> np.ndarray:
    inner = np.array([(k << 64) // partitions for k in range(1, partitions)], dtype=np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, inner), [len(keys)]])


def _add_counts(table: pa.Table) -> pa.Table:
    """Totals of each key over all chunks, for every chunk in its own order."""
    parts = list(_rows(table))
    keys = [_unpack_sorted(p["keys"]) for p in parts]
    _, at = np.unique(np.concatenate(keys), return_inverse=True)
    totals = []
    for name in ("fitted", "tuned"):
        counts = np.concatenate([unpack(p[name]) for p in parts])
        totals.append(np.bincount(at, weights=counts).astype(np.int64)[at])
    ends = np.cumsum([len(k) for k in keys])
    blobs = [[pack(own) for own in np.split(total, ends[:-1])] for total in totals]
    return pa.table({
        "chunk": table["chunk"],
        "part": table["part"],
        "fitted": pa.array(blobs[0], pa.binary()),
        "tuned": pa.array(blobs[1], pa.binary()),
    })


def _with_totals(row: dict, totals: pa.Table) -> tuple[Chunk, np.ndarray, np.ndarray, int]:
    """A chunk, its totals for words and then pairs, and its number of distinct words."""
    chunk = _open_chunk(row)
    own = sorted(_rows(totals), key=lambda t: t["part"].as_py())
    found = []
    for name in ("fitted", "tuned"):
        total = np.empty(len(chunk.keys), dtype=np.int64)
        total[chunk.order] = np.concatenate([unpack(t[name]) for t in own])
        found.append(total)
    return chunk, *found, len(unpack(row["words"]))


def _estimates(chunk: Chunk, total: np.ndarray, n_words: int, all_tokens: int) -> tuple:
    """By token: the bucket of its context's count, and two estimates of its probability."""
    seen = total[chunk.context]
    after = total[n_words + chunk.pair] / np.maximum(seen, 1)
    return np.frexp(seen.astype(float))[1], after, total[chunk.word] / max(all_tokens, 1)


def _level(p: np.ndarray) -> np.ndarray:
    return np.where(p > 0, np.rint(_STEPS * np.log2(np.maximum(p, 1e-300))), -9999).astype(np.int64)


def _tuning_cells(fitted_tokens: int):
    """Tuning tokens counted by bucket and by the size of both estimates."""

    def run(chunks: pa.Table, totals: pa.Table) -> pa.Table:
        chunk, fitted, _, n_words = _with_totals(next(_rows(chunks)), totals)
        tuning = chunk.token_folds == TUNING_FOLD
        bucket, after, alone = _estimates(chunk, fitted, n_words, fitted_tokens)
        cells = np.stack([bucket[tuning], _level(after[tuning]), _level(alone[tuning])])
        cells, n = np.unique(cells, axis=1, return_counts=True)
        return pa.table(dict(zip(["bucket", "after", "alone", "n"], map(pa.array, [*cells.astype(np.int64), n]))))

    return run


def learn_weights(cells: np.ndarray, uniform: float, rounds: int = ROUNDS) -> np.ndarray:
    """Weights of the three estimates for each of 64 buckets, by expectation-maximisation."""
    bucket, after, alone, n = cells.T
    estimates = np.stack([
        np.where(after > -9999, 2.0 ** (after / _STEPS), 0),
        np.where(alone > -9999, 2.0 ** (alone / _STEPS), 0),
        np.full(len(n), uniform),
    ])
    weights = np.full((3, 64), 1 / 3)
    for _ in range(rounds):
        shares = weights[:, bucket] * estimates
        shares *= n / shares.sum(axis=0)
        # one more of each keeps every estimate possible in buckets with little to learn from
        sums = 1 + np.stack([np.bincount(bucket, weights=s, minlength=64) for s in shares])
        weights = sums / sums.sum(axis=0)
    return weights


_SCORES = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, "
    "train_tokens bigint, base_score double, score double"
)


def _scores(all_tokens: int, vocabulary: int, weights: np.ndarray):
    def run(chunks: pa.Table, totals: pa.Table) -> pa.Table:
        chunk, fitted, tuned, n_words = _with_totals(next(_rows(chunks)), totals)
        total = fitted + tuned
        bucket, after, alone = _estimates(chunk, total, n_words, all_tokens)
        mixed = weights[0][bucket] * after + weights[1][bucket] * alone
        mixed += weights[2][bucket] / (vocabulary + 1)
        count = total[chunk.word]
        base = np.log10((count + 0.5) / (all_tokens + 0.5 * (vocabulary + 1)))
        starts = np.cumsum(chunk.sizes) - chunk.sizes
        add = lambda values: pa.array(np.add.reduceat(values, starts))
        return pa.table({
            "doc_id": pa.array(chunk.ids, pa.int64()),
            "held_out": pa.array(chunk.folds == SCORED_FOLD),
            "n_tokens": pa.array(chunk.sizes),
            "n_known": add((count > 0).astype(np.int64)),
            "train_tokens": pa.array(np.full(len(chunk.ids), all_tokens)),
            "base_score": add(base),
            "score": add(np.log10(mixed)),
        })

    return run


def _corpus_sizes(chunks: DataFrame) -> tuple[int, int]:
    """Tokens in fitting texts and in all training texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in _rows(batch)):
            folds, sizes = (np.array(row[k].as_py(), dtype=np.int64) for k in ("folds", "sizes"))
            fitted, tuned = (int(sizes[mask].sum()) for mask in _training_masks(folds))
            yield pa.RecordBatch.from_pydict({"fitted": [fitted], "tuned": [tuned]})

    sums = chunks.select("folds", "sizes").mapInArrow(run, "fitted bigint, tuned bigint")
    fitted, tuned = (x or 0 for x in sums.agg(F.sum("fitted"), F.sum("tuned")).first())
    return fitted, fitted + tuned


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of a chunk's training words."""
    for row in (row for batch in batches for row in _rows(batch)):
        folds, sizes = (np.array(row[k].as_py(), dtype=np.int64) for k in ("folds", "sizes"))
        training = np.repeat(folds != SCORED_FOLD, sizes)
        words = unpack(row["words"])
        used = np.unique(unpack(row["tokens"])[training]).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"word": pa.array(words[used].view(np.int64))})


def score_documents(docs: DataFrame) -> DataFrame:
    """The model's and the plain word model's log10 probability of every whole text."""
    spark = docs.sparkSession
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS, F.lit(0))
    texts = docs.select(F.col("doc_id").cast("bigint"), fold.cast("int").alias("fold"), "text")
    chunks = stage_table(spark, texts.mapInArrow(_chunks, _CHUNK), "chunks")

    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sent = chunks.mapInArrow(
        _send_counts(partitions), "part bigint, chunk bigint, keys binary, fitted binary, tuned binary"
    )
    totals = sent.groupBy("part").applyInArrow(
        _add_counts, "chunk bigint, part bigint, fitted binary, tuned binary"
    )
    totals = stage_table(spark, totals, "totals")

    fitted, everything = _corpus_sizes(chunks)
    vocabulary = chunks.mapInArrow(_distinct_words, "word bigint").distinct().count()
    tuning = chunks.where("tuning").groupBy("chunk")
    own = totals.join(chunks.where("tuning").select("chunk"), "chunk", "left_semi").groupBy("chunk")
    cells = tuning.cogroup(own).applyInArrow(_tuning_cells(fitted), "bucket bigint, after bigint, alone bigint, n bigint")
    cells = cells.groupBy("bucket", "after", "alone").agg(F.sum("n")).collect()
    table = np.array([tuple(c) for c in cells], dtype=np.int64).reshape(-1, 4)
    weights = learn_weights(table, 1 / (vocabulary + 1))
    both = chunks.groupBy("chunk").cogroup(totals.groupBy("chunk"))
    return both.applyInArrow(_scores(everything, vocabulary, weights), _SCORES)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of the whole documents table."""
    return score_documents(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")))
