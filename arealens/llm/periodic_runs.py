"""Find stretches of text that repeat themselves word by word, and cut each to one period.

A run repeats its first ``period`` words to its end, several times over: looped machine
output, refrains, padded pages.  A square is a piece of text followed at once by itself;
every run is a chain of squares with one period.

Squares are caught online, as words are appended.  Whenever a block of 1, 2, 4, ... words
is complete, it becomes a catcher, which compares itself with the suffix of its own length
after each word that follows.  A match ``p`` words later means that a square of period
``p`` may be under way.  A catcher of ``s`` words waits for periods from ``2 s - 1`` to
``4 s - 2`` and then gives up, since a larger block serves longer periods.  Thus any word
meets at most two catchers' comparisons for each block size.  Suffixes are compared by
hashes built from those of their halves, for all words of a batch at once.  Squares of one
period that touch or overlap are merged into a run, which is extended and checked word by word.

Defined results for unusual input:

* null and empty texts have no words and no runs; their ``collapsed`` text is empty;
* very long texts are searched whole, in time near proportion to their length;
* words in two or more runs count for each of them, and are dropped if any run drops them;
* repeated rows each give a row; an empty table gives an empty result; other columns aren't read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arealens.llm.words import Words, column_words, mix

#: A run has its period at least so many times, and at least so many words.
MIN_PERIODS = 4
MIN_WORDS = 6

_ODD = np.uint64(0x9E3779B97F4A7C15)


def caught_squares(words: np.ndarray, longest: int, repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods at which a catcher has met itself ``repeats - 1`` times, a period apart each time.

    ``longest`` is the length of the longest text among ``words``; equal words of
    different texts have to differ.
    """
    places, periods = [], []
    suffixes, size = words, 1
    while (2 * size - 1) * repeats <= longest:
        least, most = 2 * size - 1, 4 * size - 2
        later = np.concatenate([suffixes[least:], np.zeros(most + 1, dtype=np.uint64)])
        windows = np.lib.stride_tricks.sliding_window_view(later, most - least + 1)
        catchers = np.arange(0, len(suffixes), size)
        block, wait = np.nonzero(windows[catchers] == suffixes[catchers, None])
        at, period = catchers[block], wait + least
        for k in range(2, repeats):
            again = at + k * period
            inside = again < len(suffixes)
            at, period, again = at[inside], period[inside], again[inside]
            same = suffixes[again] == suffixes[at]
            at, period = at[same], period[same]
        places.append(at)
        periods.append(period)
        suffixes = mix(suffixes[:-size] * _ODD + suffixes[size:])
        size *= 2
    return (np.concatenate(places), np.concatenate(periods)) if places else (np.empty(0, int), np.empty(0, int))


def merged_runs(
    words: np.ndarray, places: np.ndarray, periods: np.ndarray, repeats: int, min_words: int
) -> list[tuple[int, int, int]]:
    """(start, length, period) of the runs that these squares belong to, in order."""
    known: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    order = np.argsort(periods, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(periods[order])) + 1):
        at, p = places[own], int(periods[own[0]])
        for q, (starts, ends) in known.items():
            if p % q == 0:  # squares inside a run of period q say nothing new
                run = np.searchsorted(starts, at, side="right") - 1
                at = at[(run < 0) | (ends[run] <= at + p)]
        if not len(at):
            continue
        breaks = np.concatenate([[-1], np.flatnonzero(words[:-p] != words[p:]), [len(words) - p]])
        after = np.unique(np.searchsorted(breaks, at))
        starts, ends = breaks[after - 1] + 1, breaks[after] + p
        long = ends - starts >= max(min_words, repeats * p)
        if long.any():
            known[p] = starts[long], ends[long]
    return sorted((s, e - s, p) for p, (starts, ends) in known.items() for s, e in zip(starts.tolist(), ends.tolist()))


def text_runs(words: Words, repeats: int, min_words: int) -> dict[int, list[tuple[int, int, int]]]:
    """Runs of each text that has any, by the text's number within ``words``."""
    lengths = np.diff(words.bounds)
    text_of = np.repeat(np.arange(len(lengths), dtype=np.uint64), lengths)
    places, periods = caught_squares(mix(words.hashes + text_of * _ODD), int(lengths.max(initial=0)), repeats)
    texts = np.searchsorted(words.bounds, places, side="right") - 1
    order = np.argsort(texts, kind="stable")
    runs = {}
    for squares in np.split(order, np.flatnonzero(np.diff(texts[order])) + 1):
        if len(squares):
            text = int(texts[squares[0]])
            start, end = words.bounds[text], words.bounds[text + 1]
            runs[text] = merged_runs(words.hashes[start:end], places[squares] - start, periods[squares], repeats, min_words)
    return {text: r for text, r in runs.items() if r}


def _collapsed(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    words = text.split()
    if runs:
        kept = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[k] for k in np.flatnonzero(kept)]
    return b" ".join(words)


def collapse_runs(docs: DataFrame, min_periods: int = MIN_PERIODS, min_words: int = MIN_WORDS) -> DataFrame:
    """Per document: its ``runs`` (start, length, period, in words) and its text with each cut to one period."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            for words in column_words(batch.column(1), lower=False):
                found = text_runs(words, min_periods, min_words)
                n = len(words.bounds) - 1
                own = texts.slice(words.first, n)
                collapsed = [_collapsed(own[k].as_py() or b"", found.get(k, [])) for k in range(n)]
                runs = [[dict(zip(("start", "length", "period"), r)) for r in found.get(k, [])] for k in range(n)]
                kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
                columns = [batch.column(0).slice(words.first, n), pa.array(runs, kind)]
                columns.append(pa.array(collapsed, pa.binary()).cast(pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "runs", "collapsed"])

    schema = "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema)


def digest_runs(collapsed: DataFrame) -> DataFrame:
    """One row per document: number of runs, the longest one, and hashes of all runs and of the collapsed text."""
    order = F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"]))
    longest = collapsed.withColumn("longest", F.array_min(order))
    length = -F.col("longest")[F.lit("col1")]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return longest.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        F.col("longest.start").alias("start"),
        length.alias("length"),
        F.col("longest.period").alias("period"),
        F.floor(length * 1000 / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
