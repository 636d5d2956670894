"""Runs of repeated words and links between similar documents, against plain versions."""

import itertools
import os
import random

import pytest
from corpora import make_docs, odd_docs, prose

from arealens.llm import ngram_join, periodic_runs

__all__ = ["make_docs", "odd_docs"]  # fixtures


def plain_runs(words, repeats=4, min_words=6):
    """Every stretch that repeats with some period, longest possible; the smallest period counts."""
    found = {}
    for p in range(1, len(words) // repeats + 1):
        same = [a == b for a, b in zip(words, words[p:])]
        for start, flag in enumerate(same):
            if flag and (start == 0 or not same[start - 1]):
                end = next((k for k in range(start, len(same)) if not same[k]), len(same)) + p
                if end - start >= max(min_words, repeats * p):
                    found.setdefault((start, end), p)
    return sorted((s, e - s, p) for (s, e), p in found.items())


def looping_texts(count):
    """Made-up texts of few letters, half of them looping to their end."""
    rng = random.Random(11)
    for _ in range(count):
        words = [rng.choice("abcdefg"[: rng.choice([1, 2, 3, 7])]) for _ in range(rng.randrange(70))]
        if words and rng.random() < 0.5:
            at, p = rng.randrange(len(words)), rng.randrange(1, 12)
            words = words[: at + p] + [words[min(at + k % p, len(words) - 1)] for k in range(p, len(words) - at)]
        yield " ".join(words)


def test_runs_equal_exhaustive_search(make_docs):
    texts = [None, "", " \n", "a " * 5, "A a " * 9, "x x " * 6, "la la\tla\nla  la la end", *looping_texts(600)]
    rows = periodic_runs.collapse_runs(make_docs([(k, t, "en", "s") for k, t in enumerate(texts)])).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = (texts[r.doc_id] or "").encode().split()
        runs = plain_runs(words)
        assert [tuple(x) for x in r.runs] == runs
        dropped = {k for start, length, p in runs for k in range(start + p, start + length)}
        assert r.collapsed.encode() == b" ".join(w for k, w in enumerate(words) if k not in dropped)


def test_long_texts_with_one_or_many_runs(make_docs):
    many = " ".join(f"w{k // 7}" for k in range(70_000))
    nested = " ".join(["a b " * 4 + "c"] * 5_000)
    rows = [(1, "a " * 150_000, "en", "s"), (2, many, "en", "s"), (3, nested, "en", "s")]
    found = {r.doc_id: r for r in periodic_runs.collapse_runs(make_docs(rows)).collect()}
    assert [tuple(r) for r in found[1].runs] == [(0, 150_000, 1)] and found[1].collapsed == "a"
    assert len(found[2].runs) == 10_000 and found[2].collapsed == " ".join(f"w{k}" for k in range(10_000))
    assert len(found[3].runs) == 5_001 and found[3].collapsed == "a b c"


def test_run_digest_of_unusual_tables(odd_docs):
    found = periodic_runs.digest_runs(periodic_runs.collapse_runs(odd_docs))
    rows = found.collect()
    assert len(rows) == odd_docs.count() and all(r.runs_sha256 and r.collapsed_sha256 for r in rows)
    assert found.where("n_runs = 0 and start is not null").count() == 0
    assert periodic_runs.collapse_runs(odd_docs.limit(0)).count() == 0


def _ngrams(text, width):
    words = (text or "").encode().lower().split()
    n = min(width, len(words))
    return frozenset(tuple(words[k : k + n]) for k in range(len(words) - n + 1)) if words else frozenset()


def plain_components(texts, width, min_percent):
    sets = [_ngrams(t, width) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= min_percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    return group


def edited(text, changes, rng):
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("min_percent", [50, 80, 90])
def test_links_equal_full_comparison(make_docs, min_percent):
    rng = random.Random(min_percent)
    texts = [None, "", "\t", "one", "ONE", "one two", "one two three", "one two three one two three"]
    texts += [edited(prose(k % 9, 30 + 40 * (k % 4)), rng.randrange(6), rng) for k in range(220)]
    docs = make_docs([(k, t, "en", "s") for k, t in enumerate(texts)])
    found = ngram_join.similar_documents(docs, 3, min_percent).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(plain_components(texts, 3, min_percent)))
    assert {r.doc_id: r.n_shingles for r in found} == {k: len(_ngrams(t, 3)) for k, t in enumerate(texts)}


def test_crowds_of_near_copies_are_linked_through_their_original(make_docs):
    rng = random.Random(3)
    original = prose(2, 300)
    texts = [edited(original, 4, rng) for _ in range(1500)] + [original]
    texts += [" ".join(f"o{k}x{j}" for j in range(50)) for k in range(30)]
    docs = make_docs([(k, t, "en", "s") for k, t in enumerate(texts)])
    found = {r.doc_id: r.component_id for r in ngram_join.similar_documents(docs).collect()}
    assert found == {k: 0 if k <= 1500 else k for k in range(len(texts))}


def test_links_of_unusual_tables(odd_docs):
    rows = ngram_join.similar_documents(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    copies = {r.component_id for r in rows if r.doc_id is not None and r.doc_id >= 30}
    assert copies == {1}  # copies of the text of document 1
    assert {r.component_id for r in rows if r.doc_id is None} == {3}
    assert ngram_join.similar_documents(odd_docs.limit(0)).count() == 0


def test_texts_stay_in_place_when_their_sets_are_made(spark, make_docs):
    """However many documents may have links, their n-gram sets are shuffled and not the texts."""
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        docs = make_docs([(k, prose(k % 3), "en", "s") for k in range(9)])
        nodes = ngram_join.sociable_nodes(ngram_join.ngram_signatures(docs, 3), 90)
        plan = ngram_join._whole_sets(docs, nodes, 3)._jdf.queryExecution().sparkPlan().toString().splitlines()
    finally:
        spark.conf.set(limit, before)
    (made,) = [k for k, line in enumerate(plan) if "MapInArrow" in line and "ngrams" in line]
    depth = plan[made].index("MapInArrow")
    inputs = itertools.takewhile(lambda line: len(line) - len(line.lstrip(" :+-")) > depth, plan[made + 1 :])
    assert not [line for line in inputs if "Join" in line]
