"""Spelling groups against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest
from corpora import make_docs, odd_docs

from arealens.llm import spelling

__all__ = ["make_docs", "odd_docs"]  # fixtures


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def plain_groups(texts, min_letters, min_count):
    found = Counter()
    for text in texts:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        found.update(w for w in re.findall("[A-Za-zÀ-ÿ]+", lower) if len(w) >= min_letters)
    n = {w: c for w, c in found.items() if c >= min_count}
    near = {w: [v for v in n if one_apart(w, v)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best is not None and n[best] >= 2 * n[w] else None
    rows = {}
    for w in n:
        root = w
        while form[root] is not None:
            root = form[root]
        rows[w] = (form[w], root, n[w], len(near[w]), n.get(form[w]))
    return rows


def variants(seed, count):
    """Made-up words of few letters, misspelled again and again."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abnoé×") for _ in range(rng.randrange(3, 11))) for _ in range(count)]
    for _ in range(3 * count):
        w, at = rng.choice(words), rng.randrange(3)
        words.append(w[:at] + rng.choice(["", "a", "n", w[at : at + 1] + "o"]) + w[at + 1 :])
    return [w for w in words for _ in range(rng.choice([1, 2, 3, 4, 9, 30]))]


@pytest.mark.parametrize("min_letters", [3, 5])
def test_groups_equal_comparison_of_all_words(make_docs, min_letters):
    texts = [None, "", "Tables, tables; TABLES tabels tabels tabels", "École école " * 3]
    for seed in range(4):
        words = variants(seed, 60)
        random.Random(seed).shuffle(words)
        texts += [" ".join(words[k : k + 50]) for k in range(0, len(words), 50)]
    docs = make_docs([(k, t, "en", "s") for k, t in enumerate(texts)])
    found = {r.word: tuple(r)[1:] for r in spelling.group_spellings(docs, min_letters, 3).collect()}
    expected = plain_groups(texts, min_letters, 3)
    assert found == expected
    assert sum(form is not None for form, *_ in expected.values()) > 50


def test_a_change_leaves_as_many_grams_as_promised():
    frequent = {"ab", "abn", "no", "na", "ana"}
    for word in {w for w in variants(7, 80) if len(w) >= 5}:
        grams, affected = spelling.word_grams(word, frequent)
        for at in range(len(word) + 1):
            for other in (word[:at] + word[at + 1 :], word[:at] + "n" + word[at:], word[:at] + "b" + word[at + 1 :]):
                left = Counter(grams) & Counter(spelling.word_grams(other, frequent)[0])
                assert left.total() >= len(grams) - affected, (word, other)


def test_unusual_tables(odd_docs):
    assert spelling.group_spellings(odd_docs).count() == 0  # no word of five letters
    assert spelling.group_spellings(odd_docs.limit(0)).count() == 0
