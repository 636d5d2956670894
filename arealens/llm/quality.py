"""Reject documents whose text statistics are outliers among their own kind.

Every document gets a vector of transformed text statistics.  For each language
and source, a minimum-covariance-determinant estimate (the mean and covariance
of the tightest half of the documents) describes what is usual there, however
odd the rest is.  Documents far from it, by Mahalanobis distance, are rejected,
as are those that fail two plain rules on length and repetition.

Defined results for unusual input:

* a null text has no words and fails the length rule, as does an empty one;
* null languages and sources form groups of their own;
* repeated rows are judged alike and each is returned;
* an empty table gives an empty result; extra columns never clash, because only
  ``doc_id``, ``text``, ``lang`` and ``source`` are read.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arealens.llm.words import column_words, shingles
from arealens.session import stage_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: Squared robust distance beyond which a document is rejected.
MAX_DISTANCE = 60.0
#: Concentration steps; the estimates no longer move after a handful.
STEPS = 5

SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\x0b\x0c\r"
_UPPER = bytes(range(65, 91))

#: The statistics: log of the mean word length, then the arcsine of the square
#: root of four shares: capitals, symbols, repeated words, repeated lines.
#: Each comes with the least standard deviation that counts as usual variation,
#: so that groups where a statistic never varies don't reject its first change.
FEATURES = {"word_length": 0.06, "capitals": 0.06, "symbols": 0.03, "repeats": 0.2, "lines": 0.2}
#: Statistics are whole thousandths: their sums are exact, so reruns agree.
UNIT = 1000
#: A half-sample's covariance times this estimates that of the whole, for five normal statistics.
HALF_SAMPLE_FACTOR = 1.912

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_P = len(FEATURES)
_PAIRS = [(i, j) for i in range(_P) for j in range(i, _P)]


def _repeated_words(hashes: np.ndarray) -> int:
    """Words in three-word windows that occur at least twice."""
    windows = shingles(hashes, 3)
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    at = np.isin(windows, twice)
    covered = np.zeros(len(hashes), dtype=bool)
    for k in range(3):
        covered[k : k + len(at)] |= at
    return int(covered.sum())


def _text_counts(text: str, hashes: np.ndarray) -> tuple:
    """The five counts, then capitals and lines with a word."""
    data = text.encode()
    without = lambda chars: len(data) - len(data.translate(None, chars))
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(hashes),
        len(text) - without(_SPACES),
        without(SYMBOLS),
        len(lines) - len(set(lines)),
        _repeated_words(hashes),
        without(_UPPER),
        len(lines),
    )


def _statistics(counts: np.ndarray) -> np.ndarray:
    words, chars, symbols, dup_lines, repeats, capitals, lines = counts.T.astype(float)
    share = lambda part, whole: np.arcsin(np.sqrt(part / np.maximum(whole, 1)))
    columns = [
        np.log(np.maximum(chars, 1) / np.maximum(words, 1)),
        share(capitals, chars),
        share(symbols, chars),
        share(repeats, words),
        share(dup_lines, lines),
    ]
    return np.rint(np.stack(columns, axis=1) * UNIT).astype(np.int64)


def add_statistics(docs: DataFrame, prefix: str = "") -> DataFrame:
    """``docs`` with the counts and the statistics of every whole text."""
    names = [prefix + c for c in [*COUNTS, *FEATURES]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            counts = np.zeros((len(texts), 7), dtype=np.int64)
            for words in column_words(texts, lower=False):
                for k in range(len(words.bounds) - 1):
                    row = words.first + k
                    if text := texts[row].as_py():
                        own = words.hashes[words.bounds[k] : words.bounds[k + 1]]
                        counts[row] = _text_counts(text, own)
            added = np.concatenate([counts[:, :5], _statistics(counts)], axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(added[:, i]) for i in range(added.shape[1]))],
                names=[*batch.schema.names, *names],
            )

    schema = T.StructType([*docs.schema.fields, *(T.StructField(n, T.LongType()) for n in names)])
    return docs.mapInArrow(run, schema)


def base_failed(prefix: str = "") -> Column:
    """The two plain rules: too few words, or mostly repeated ones."""
    words, repeats = F.col(prefix + "n_words"), F.col(prefix + "n_repeat_words")
    return (words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * words)


def _distance(prefix: str = "") -> Column:
    """Squared Mahalanobis distance of a row from its group's centre."""
    gap = [F.col(prefix + c) - F.col("centre of group")[i] for i, c in enumerate(FEATURES)]
    terms = [gap[i] * gap[j] * F.col("precision of group")[k] for k, (i, j) in enumerate(_PAIRS)]
    return sum(terms[1:], terms[0])


def _describe(covariance: np.ndarray) -> list[float]:
    """The inverse covariance as the factors of the distance's terms."""
    floor = np.diag([(s * UNIT) ** 2 for s in FEATURES.values()])
    inverse = np.linalg.inv(covariance + floor)
    return [float(inverse[i, j] * (1 if i == j else 2)) for i, j in _PAIRS]


_GROUP = "lang string, source string, centre array<double>, precision array<double>"


def _from_quartiles(rows: pd.DataFrame) -> pd.DataFrame:
    centres, precisions = [], []
    for quartiles in rows[list(FEATURES)].itertuples(index=False):
        low, mid, high = np.array([list(q) for q in quartiles], dtype=float).T
        centres.append(mid.tolist())
        precisions.append(_describe(np.diag(((high - low) / 1.349) ** 2)))
    return rows[["lang", "source"]].assign(centre=centres, precision=precisions)


def _concentrate(rings: pd.DataFrame) -> pd.DataFrame:
    """Mean and covariance of the nearest half of a group, from sums by ring of distance."""
    rings = rings.sort_values("ring")
    reached = rings["n"].cumsum()
    half = (reached.iloc[-1] + _P + 1) // 2
    inner = rings[reached.shift(fill_value=0) < half]
    n = float(inner["n"].sum())
    centre = np.array([inner[f"s{i}"].sum() / n for i in range(_P)])
    covariance = np.zeros((_P, _P))
    for i, j in _PAIRS:
        covariance[i, j] = covariance[j, i] = inner[f"p{i}_{j}"].sum() / n - centre[i] * centre[j]
    return pd.DataFrame({
        "lang": [rings["lang"].iloc[0]],
        "source": [rings["source"].iloc[0]],
        "centre": [centre.tolist()],
        "precision": [_describe(covariance * HALF_SAMPLE_FACTOR)],
    })


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` beside their group's estimate; null languages and sources match themselves."""
    groups = groups.select(
        F.struct("lang", "source").alias("name of group"),
        F.col("centre").alias("centre of group"),
        F.col("precision").alias("precision of group"),
    )
    key = F.struct(rows["lang"], rows["source"])
    return rows.join(groups, key.eqNullSafe(groups["name of group"]), "left").drop("name of group")


def group_estimates(statistics: DataFrame, steps: int = STEPS) -> DataFrame:
    """Centre and inverse covariance of each language and source.

    Each step sums the vectors by group and ring of distance, in one pass with
    partial sums on the map side, so a group of any size takes no single task.
    """
    rows = statistics.where(~base_failed()).select("lang", "source", *FEATURES)
    quartiles = rows.groupBy("lang", "source").agg(
        *(F.percentile_approx(c, [0.25, 0.5, 0.75]).alias(c) for c in FEATURES)
    )
    groups = quartiles.mapInPandas(lambda it: map(_from_quartiles, it), _GROUP)
    x = [F.col(c) for c in FEATURES]
    for _ in range(steps):
        ring = F.floor(16 * F.log2(F.greatest(_distance(), F.lit(1e-3)))).alias("ring")
        rings = _with_group(rows, groups).groupBy("lang", "source", ring).agg(
            F.count("*").alias("n"),
            *(F.sum(x[i]).alias(f"s{i}") for i in range(_P)),
            *(F.sum(x[i] * x[j]).alias(f"p{i}_{j}") for i, j in _PAIRS),
        )
        groups = rings.groupBy("lang", "source").applyInPandas(_concentrate, _GROUP)
        groups = stage_table(statistics.sparkSession, groups, "quality-groups")
    return groups


def judge_documents(docs: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Counts and verdict of every document; ``kept`` is false for rejected ones."""
    read = docs.select("doc_id", "text", "lang", "source")
    statistics = stage_table(docs.sparkSession, add_statistics(read).drop("text"), "quality-statistics")
    judged = _with_group(statistics, group_estimates(statistics))
    distance = F.when(~base_failed(), _distance())
    return judged.select(
        "doc_id",
        *COUNTS,
        base_failed().alias("base_failed"),
        (~base_failed() & (distance <= max_distance)).alias("kept"),
        distance.alias("distance"),
    )


def keep_usual_documents(docs: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """The rows of ``docs`` that are kept, with their columns.

    Texts are read twice (to learn the groups, then to judge) and never shuffled.
    """
    learn = add_statistics(docs.select("text", "lang", "source")).drop("text")
    groups = group_estimates(stage_table(docs.sparkSession, learn, "quality-statistics"))
    own = "quality statistic "
    judged = _with_group(add_statistics(docs, own), groups)
    return judged.where(~base_failed(own) & (_distance(own) <= max_distance)).select(*docs.columns)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdicts over the whole documents table."""
    return judge_documents(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")))
