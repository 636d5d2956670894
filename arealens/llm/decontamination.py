"""Find benchmark passages inside documents.

Windows of a document as long as a benchmark item get a SimHash fingerprint of
their word shingles.  Fingerprints are looked up in a multi-index: cut into one
block more than the radius, two fingerprints within the radius must agree on a
block.  What is found is verified by the exact similarity of the weighted
shingles, the weight being how often a shingle occurs.  A window without any
shingle of the benchmark can't be similar to an item, so only windows that line up
with a shared shingle are fingerprinted; whole texts are searched for those.

The benchmark is read in blocks of bounded size, one pass over the documents each.

Defined results for unusual input:

* null and empty texts match nothing; an item or text with fewer than five words
  is one short shingle, so such an item only matches a text that consists of it;
* repeated items and repeated documents each match; a null id is passed on;
* an empty benchmark matches nothing; other columns are not read, and
  :func:`drop_contaminated` returns them unchanged.
"""

from __future__ import annotations

import math
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arealens.llm.near_duplicates import text_shingles
from arealens.llm.words import column_words, shingles

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: Bits in which the fingerprints of similar windows may differ.
RADIUS = 20
#: Benchmark text that one pass over the documents looks for.
BLOCK_CHARS = 16_000_000

_BITS = 64
_FILTER_BITS = 22


def fingerprint(window: np.ndarray) -> int:
    """The 64 signs of the summed bits of all shingles."""
    bits = np.unpackbits(window.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0)
    return int.from_bytes(np.packbits(2 * bits.astype(np.int64) > len(window)).tobytes(), "big")


def _blocks(print_: int) -> list[tuple[int, int]]:
    """A fingerprint's bits in ``RADIUS + 1`` numbered blocks."""
    cuts = [k * _BITS // (RADIUS + 1) for k in range(RADIUS + 2)]
    return [(k, print_ >> lo & (1 << hi - lo) - 1) for k, (lo, hi) in enumerate(zip(cuts, cuts[1:]))]


def weighted_similarity(left: np.ndarray, right: np.ndarray) -> float:
    """Shared occurrences of shingles over all occurrences."""
    a, n = np.unique(left, return_counts=True)
    b, m = np.unique(right, return_counts=True)
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    shared = int(np.minimum(n[i], m[j]).sum())
    return shared / (len(left) + len(right) - shared)


class ItemIndex:
    """Shingles, places and fingerprints of some benchmark items."""

    def __init__(self, ids: list, texts: list[str]):
        self.ids, self.items = [], []
        for words in column_words(pa.array(texts, pa.string())):
            for k in range(len(words.bounds) - 1):
                own = text_shingles(words.hashes[words.bounds[k] : words.bounds[k + 1]], SHINGLE_WORDS)
                if len(own):
                    self.ids.append(ids[words.first + k])
                    self.items.append(own)
        self.places = defaultdict(set)  # shingle: item lengths and places in them
        self.index = defaultdict(list)  # length and block of a fingerprint: items
        self.prints = [fingerprint(own) for own in self.items]
        for item, own in enumerate(self.items):
            for place, shingle in enumerate(own.tolist()):
                self.places[shingle].add((len(own), place))
            for block in _blocks(self.prints[item]):
                self.index[len(own), block].append(item)
        known = np.array(list(self.places), dtype=np.uint64)
        self.maybe = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.maybe[known >> np.uint64(64 - _FILTER_BITS)] = True

    def shared(self, hashes: np.ndarray) -> np.ndarray:
        """Places of shingles that some item has."""
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(64 - _FILTER_BITS)])
        return np.array([k for k in at if int(hashes[k]) in self.places], dtype=np.int64)

    def search(self, own: np.ndarray) -> dict[int, tuple[float, int]]:
        """Items in a text's shingles, each with its best similarity and first such place."""
        found: dict[int, tuple[float, int]] = {}
        windows = {
            (min(max(at - place, 0), max(len(own) - length, 0)), length)
            for at in self.shared(own).tolist()
            for length, place in self.places[int(own[at])]
        }
        for start, length in sorted(windows):
            window = own[start : start + length]
            print_ = fingerprint(window)
            near = {item for block in _blocks(print_) for item in self.index.get((length, block), ())}
            for item in near:
                if (print_ ^ self.prints[item]).bit_count() <= RADIUS:
                    similarity = weighted_similarity(window, self.items[item])
                    if similarity >= MIN_SIMILARITY and similarity > found.get(item, (0.0, 0))[0]:
                        found[item] = (similarity, start)
        return found

    def search_column(self, texts: pa.Array) -> Iterator[tuple[int, dict[int, tuple[float, int]]]]:
        """The rows with matches, and those."""
        for words in column_words(texts):
            bounds = words.bounds
            at = self.shared(shingles(words.hashes, SHINGLE_WORDS))
            rows = np.searchsorted(bounds, at, side="right") - 1
            short = np.flatnonzero(np.diff(bounds) < SHINGLE_WORDS)
            for k in np.union1d(rows, short).astype(int).tolist():
                own = text_shingles(words.hashes[bounds[k] : bounds[k + 1]], SHINGLE_WORDS)
                if found := self.search(own):
                    yield words.first + k, found


def item_indexes(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """An index for each block of the benchmark; ids decide the block."""
    items = benchmark.select("item_id", "text").where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = math.ceil(chars / BLOCK_CHARS)
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        rows.sort(key=lambda r: (r.item_id is None, r.item_id, r.text))
        yield ItemIndex([r.item_id for r in rows], [r.text for r in rows])


def _matches(index: ItemIndex):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, items, places, scores = [], [], [], []
            for row, found in index.search_column(batch.column(1)):
                for item, (similarity, start) in sorted(found.items()):
                    rows.append(row)
                    items.append(index.ids[item])
                    places.append(start)
                    scores.append(similarity)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows, pa.int64())),
                    pa.array(items, pa.int64()),
                    pa.array(places, pa.int64()),
                    pa.array(scores, pa.float64()),
                ],
                names=["doc_id", "item_id", "first_word", "similarity"],
            )

    return run


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for each document and benchmark item found in it, with the place of the best match."""
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    schema = "doc_id bigint, item_id bigint, first_word bigint, similarity double"
    found = [texts.mapInArrow(_matches(index), schema) for index in item_indexes(benchmark)]
    return reduce(DataFrame.union, found or [docs.sparkSession.createDataFrame([], schema)])


def _clean(index: ItemIndex):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.ones(batch.num_rows, dtype=bool)
            texts = batch.column(batch.schema.get_field_index("text"))
            keep[[row for row, _ in index.search_column(texts)]] = False
            yield batch.filter(pa.array(keep))

    return run


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item; no text is shuffled."""
    for index in item_indexes(benchmark):
        docs = docs.mapInArrow(_clean(index), docs.schema)
    return docs


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in the whole documents table."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    return find_passages(docs, spark.read.parquet(os.path.join(tables_dir, "benchmark.parquet")))
