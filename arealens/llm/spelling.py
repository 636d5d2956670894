"""Group the spellings of a word: find words one letter apart and the form most texts use.

Words are compared through an index of grams of variable length:

1. A dictionary of grams is gathered from the words.  It starts from pairs of letters; a
   gram that many words share is replaced by its longer continuations, up to four letters.
   Rare grams stay short, so no entry of the index is much longer than it has to be.
2. Each word is taken apart: at every letter starts the longest gram of the dictionary.
   How far one had to read to choose it is known, too, hence how many of a word's grams
   a single changed letter can affect at most, wherever it stands.
3. One gram more than that, the word's rarest ones, are looked up.  A word one letter apart
   has at least one of them, shifted by a letter at most.
4. For the words found, the lists of grams are merged, as bit patterns: neither may lack more
   of the other's than a changed letter can affect.  What remains is compared letter by letter.

Defined results for unusual input:

* null and empty texts have no words; very long texts and words are read whole;
* repeated rows count each time, like any other occurrence of a word;
* of equally frequent forms the first in code-point order is taken;
* an empty table gives an empty result; other columns are not read.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arealens.session import stage_table

LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS = 5
MIN_COUNT = 3
#: A form is at least so many times as frequent as the spelling it stands for.
MIN_RATIO = 2

SHORTEST, LONGEST = 2, 4
#: A gram found in a larger share of all places is replaced by longer ones.  So the dictionary
#: holds at most 5,000 grams of each length that go on, whatever the number of words.
FREQUENT_SHARE = 0.0002
END = "$"

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and its number of occurrences ``n``, of words long and frequent enough."""
    find = re.compile(f"[{LETTERS}]{{{min_letters},}}").findall

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for text in batch.column(0):
                found.update(find((text.as_py() or "").translate(_LOWER)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"]
            )

    counted = docs.select("text").mapInArrow(run, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def frequent_grams(words: DataFrame, longest: int = LONGEST) -> set[str]:
    """Grams that are too frequent to be looked up and go on with a further letter."""
    ended = words.select(F.concat("word", F.lit(END)).alias("word")).withColumn("letters", F.length("word"))
    places = ended.agg(F.sum("letters")).first()[0] or 0
    lengths = F.explode(F.sequence(F.lit(SHORTEST), F.lit(longest - 1))).alias("length")
    spans = ended.select("word", "letters", lengths).where("letters >= length")
    starts = F.explode(F.sequence(F.lit(1), F.col("letters") - F.col("length") + 1)).alias("at")
    grams = spans.select("word", "length", starts).select(F.expr("substring(word, at, length)").alias("gram"))
    often = grams.groupBy("gram").count().where(F.col("count") > FREQUENT_SHARE * places)
    return {row["gram"] for row in often.toLocalIterator()}


def word_grams(word: str, frequent: set[str], longest: int = LONGEST) -> tuple[list[str], int]:
    """The gram that starts at each letter, and how many a single change can affect at most."""
    ended = word + END
    grams, reach = [], np.zeros(len(ended) + 1, dtype=np.int64)
    for at in range(len(word)):
        stop = at + SHORTEST
        while stop < len(ended) and stop - at < longest and ended[at:stop] in frequent:
            stop += 1
        grams.append(ended[at:stop])
        reach[at] += 1
        reach[stop] -= 1
    return grams, int(np.cumsum(reach).max())


def indexed_words(words: DataFrame, longest: int = LONGEST) -> DataFrame:
    """Each word with its ``grams``, their bit pattern, and how many one change can affect."""
    frequent = frequent_grams(words, longest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [word_grams(word, frequent, longest) for word in batch.column(0).to_pylist()]
            bits = np.zeros(len(parts), dtype=np.uint64)
            for k, (grams, _) in enumerate(parts):
                for gram in grams:
                    bits[k] |= np.uint64(1 << zlib.crc32(gram.encode()) % 64)
            columns = [batch.column(0), pa.array([grams for grams, _ in parts], pa.list_(pa.string()))]
            columns += [pa.array(bits.view(np.int64)), pa.array([affected for _, affected in parts], pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, names=["word", "grams", "bits", "affected"])

    return words.select("word").mapInArrow(run, "word string, grams array<string>, bits bigint, affected int")


def near_words(indexed: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of words that differ by one inserted, deleted or replaced letter.

    The shorter word of a pair looks up the longer one, and equally long ones each other.
    """
    letters = F.length("word").alias("letters")
    placed = indexed.select(F.struct("word", "bits", "affected").alias("b"), letters, F.posexplode("grams").alias("at", "gram"))
    often = placed.groupBy("gram").agg(F.count("*").alias("often"))
    own = F.array_sort(F.collect_list(F.struct("often", "gram", "at")))
    ranked = placed.join(often, "gram").groupBy(F.col("b").alias("a"), "letters").agg(own.alias("own"))
    rarest = F.explode(F.slice("own", F.lit(1), F.col("a.affected") + 1)).alias("g")
    moves = F.array(*(F.struct(F.lit(more).alias("more"), F.lit(by).alias("by")) for more, by in ((0, 0), (1, 0), (1, 1))))
    sought = ranked.select("a", "letters", rarest).select("a", "letters", "g", F.explode(moves).alias("move"))
    sought = sought.select(
        "a", "g.gram", (F.col("letters") + F.col("move.more")).alias("letters"), (F.col("g.at") + F.col("move.by")).alias("at")
    )

    def lacks(x: str, y: str) -> Column:
        return F.bit_count(F.col(f"{x}.bits").bitwiseAND(F.bitwise_not(F.col(f"{y}.bits"))))

    merged = (lacks("a", "b") <= F.col("a.affected")) & (lacks("b", "a") <= F.col("b.affected"))
    once = (F.length("a.word") < F.col("letters")) | (F.col("a.word") < F.col("b.word"))
    found = sought.join(placed, ["gram", "letters", "at"]).where(once & merged)
    found = found.select(F.col("a.word").alias("a"), F.col("b.word").alias("b"))
    return found.where(F.levenshtein("a", "b", 1) == 1).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from each word to the last.  Steps double each round; a form is twice as frequent as its word."""
    spark = forms.sparkSession
    steps = stage_table(spark, forms.select("word", F.coalesce("form", "word").alias("root")), "forms")
    while True:
        ahead = steps.toDF("root", "further")
        moved = stage_table(spark, steps.join(ahead, "root").select("word", "root", "further"), "forms")
        steps = moved.select("word", F.col("further").alias("root"))
        if moved.where("root <> further").isEmpty():
            return steps


def group_spellings(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """One row per word: the more frequent near word it is a spelling of, and the root these lead to."""
    spark = docs.sparkSession
    words = stage_table(spark, count_words(docs, min_letters, min_count), "words")
    indexed = stage_table(spark, indexed_words(words, min(LONGEST, min_letters - 1)), "word-grams")
    pairs = stage_table(spark, near_words(indexed), "near-words")
    both = pairs.toDF("word", "near").union(pairs.select("b", "a"))
    counts = words.toDF("near", "near_n")
    best = F.min(F.struct(-F.col("near_n"), F.col("near")))
    near = both.join(counts, "near").groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    known = words.join(near, "word", "left").withColumn("form_n", -F.col("best")[F.lit("col1")])
    frequent = F.col("form_n") >= F.col("n") * MIN_RATIO
    forms = known.select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(frequent, F.col("form_n")).alias("form_n"),
    )
    forms = stage_table(spark, forms, "forms")
    return forms.join(_roots(forms), "word").select("word", "form", "root", "n", "n_near", "form_n")
