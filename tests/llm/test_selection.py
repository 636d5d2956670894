"""Quality verdicts, near duplicates, decontamination, mixing and sharding against plain versions."""

import itertools
import os

import pytest
from corpora import WORDS, make_docs, odd_docs, prose
from pyspark.sql import functions as F

from arealens.llm import decontamination, mixing, near_duplicates, quality, sharding
from arealens.llm.sharding import fill, smallest_cuts

__all__ = ["make_docs", "odd_docs"]  # fixtures

OPERATORS = {
    "quality": quality.keep_usual_documents,
    "near duplicates": near_duplicates.keep_one_per_group,
    "mix": mixing.mix_documents,
    "decontamination": lambda d: decontamination.drop_contaminated(
        d, d.sparkSession.createDataFrame([(1, prose(7, 40)), (2, None)], "item_id bigint, text string")
    ),
    "shards": lambda d: sharding.shard_documents(d).select("row.*"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables_keep_their_columns(name, odd_docs):
    kept = OPERATORS[name](odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r.size for r in kept.collect()} <= {"own"}
    assert OPERATORS[name](odd_docs.limit(0)).count() == 0


def _counts(text):
    words = (text or "").encode().split()
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    lines = [x for x in (text or "").split("\n") if x.encode().strip()]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    chars = sum(len(w.decode()) for w in words)
    return len(words), chars, symbols, len(lines) - len(set(lines)), len(covered)


def test_quality_counts_and_verdicts(make_docs):
    texts = [None, "", "a b c a b c", "é ü\n\né ü\n#x", "a\x0bb\x1cc d\u00a0e", *(prose(k) for k in range(40))]
    junk = " ".join(f"{w}***" for w in WORDS[:90])  # made-up junk
    rows = [(k, t, "en", "s") for k, t in enumerate([*texts, junk])]
    found = {r.doc_id: r for r in quality.judge_documents(make_docs(rows)).collect()}
    for k, text, *_ in rows:
        r = found[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _counts(text)
    assert [k for k in found if found[k].kept] == [k for k in sorted(found) if 5 <= k < 45] or all(
        found[k].kept == (5 <= k < 45) for k in found
    )


def _shingles(text, width):
    words = (text or "").encode().lower().split()
    n = min(width, len(words))
    return {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if words else set()


def test_near_duplicate_groups_equal_full_comparison(make_docs):
    texts = [None, "", "one two", "ONE two", *(prose(k) for k in range(12))]
    for k, cut in itertools.product(range(4), (3, 9, 14, 40)):
        words = prose(k).split()
        words[cut : cut + cut // 3 + 1] = ["new"] * (cut // 3)
        texts.append(" ".join(words))
    sets = [_shingles(t, 4) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    docs = make_docs([(k, t, "en", "s") for k, t in enumerate(texts)])
    found = near_duplicates.near_duplicate_groups(docs, width=4).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))
    assert {r.doc_id: r.n_shingles for r in found} == {k: len(s) for k, s in enumerate(sets)}
    assert len(set(group)) < len(texts) - 8


def _crowd(suffixes):
    """Texts that share a long template; each has its own words after it."""
    template = [f"t{k}" for k in range(103)]
    return [" ".join([*template, *own]) for own in suffixes]


def test_links_inside_a_crowd_of_unlinked_documents_are_found(make_docs):
    n = 4000
    suffixes = [[f"s{k // 2 if j < 3 and k < 800 else k + n}x{j}" for j in range(15)] for k in range(n)]
    docs = make_docs([(k * 7919 % n, t, "en", "s") for k, t in enumerate(_crowd(suffixes))])
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs, width=4).collect()}
    names = [min(k * 7919 % n, (k ^ 1) * 7919 % n) if k < 800 else k * 7919 % n for k in range(n)]
    assert found == {k * 7919 % n: name for k, name in enumerate(names)}


def test_links_through_common_words_alone_are_found(make_docs):
    lengths = [2, 9, 20, *range(24, 324)]
    texts = _crowd([[f"s{k}x{j}" for j in range(size)] for k, size in enumerate(lengths)])
    docs = make_docs([(k, t, "en", "s") for k, t in enumerate(texts)])
    found = near_duplicates.near_duplicate_groups(docs, width=4).collect()
    # texts with a and b own words are linked if 100 / (100 + a + b) is at least 0.8
    linked = {k for k, size in enumerate(lengths) if size + 2 <= 25}
    assert {r.doc_id for r in found if r.component_id == 0} == linked


def test_pairs_that_share_many_shingles_meet_once(spark):
    """Many shingles in common make one candidate, not one for each of them."""
    schema = "node bigint, size bigint, pattern array<bigint>, rare array<bigint>, `group` bigint, stands boolean, salt int"
    shared, pattern = list(range(100, 300)), [0] * near_duplicates.PATTERN_WORDS
    rows = [(k, 1000, pattern, sorted([*shared, k]), k, False, 0) for k in range(5)]
    rows.append((5, 1000, pattern, [7, 299], 5, False, 0))  # shares only the last one
    sets = spark.createDataFrame(rows, schema)
    once = F.col("x.node") < F.col("y.node")
    found = near_duplicates.meeting_pairs("rare", sets, sets, once, 80).collect()
    assert sorted(map(tuple, found)) == list(itertools.combinations(range(6), 2))


def test_only_near_duplicates_and_equal_rows_are_removed(make_docs):
    near = " ".join([*prose(1).split()[:-2], "new", "end"])
    rows = [(None, prose(k), "en", "s") for k in range(1, 6)] + [(9, near, "en", "s")]
    rows += [(5, prose(k), "en", "s") for k in (11, 12, 13)] + [(6, prose(13) + " more", "en", "s")]
    rows += [(None, None, lang, "s") for lang in ("en", "en", "fr")]
    kept = near_duplicates.keep_one_per_group(make_docs(rows)).collect()
    expected = [(None, prose(k), "en") for k in range(2, 6)] + [(9, near, "en")]
    expected += [(5, prose(k), "en") for k in (11, 12, 13)] + [(None, None, "en"), (None, None, "fr")]
    assert sorted(map(str, ((r.doc_id, r.text, r.lang) for r in kept))) == sorted(map(str, expected))


def test_benchmark_passages_are_found_whole_edited_and_nowhere_else(spark, make_docs):
    item = prose(11, 40)
    edited = item.replace(item.split()[20], "other", 1)
    rows = [(1, f"{prose(2)} {item.upper()} {prose(3)}"), (2, f"{prose(4)} {edited}"), (3, prose(5)), (4, "w1 w2")]
    docs = make_docs([(*r, "en", "s") for r in rows])
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "w1 w2")], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.find_passages(docs, benchmark).collect()}
    assert {(1, 7), (4, 9)} <= set(found) <= {(1, 7), (2, 7), (4, 9)}
    assert found[1, 7].first_word == 120 and found[1, 7].similarity == 1.0
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()} >= {3}


def test_mix_comes_near_its_targets_and_agrees_on_reruns(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = mixing.document_mix(spark, tables).collect()
    again = mixing.document_mix(spark, tables).collect()
    assert {(r.doc_id, r.taken) for r in rows} == {(r.doc_id, r.taken) for r in again}
    assert all(r.taken <= 3 * r["size"] for r in rows)
    longest = max(r["size"] for r in rows)
    by_target = {}
    for r in rows:
        taken, target = by_target.get((r.source_size, r.target), (0, r.target))
        by_target[r.source_size, r.target] = (taken + r.taken, target)
    assert sum(t for _, t in by_target.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert all(abs(taken - target) <= longest for taken, target in by_target.values())


def test_smallest_cuts_equal_exhaustive_search():
    for sizes in ([5, 1, 1, 9, 2, 2, 3], [1] * 7, [8], [2, 30, 1, 1]):
        for shards in (1, 2, 3, 4):
            best = min(
                max(sum(sizes[a:b]) for a, b in zip((0, *cuts), (*cuts, len(sizes))))
                for n in range(min(shards, len(sizes)))
                for cuts in itertools.combinations(range(1, len(sizes)), n)
            )
            cuts = smallest_cuts(sizes, shards)
            assert max(sum(sizes[a:b]) for a, b in zip([0, *cuts], [*cuts, len(sizes)])) == best
    assert smallest_cuts([], 3) == [] and fill([5], 4, 2) is None


def test_shards_keep_equal_texts_together_and_slots_gapless(odd_docs):
    rows = sharding.shard_documents(odd_docs, 4).collect()
    assert len(rows) == odd_docs.count()
    shards, slots = {}, {}
    for r in rows:
        shards.setdefault(r.row.text or "", set()).add(r.shard)
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(len(s) == 1 for s in shards.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
