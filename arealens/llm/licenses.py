"""Find licence notices through a positional index of their words.

The index knows every place of every word in the notices.  Of a text's words those are
looked up that are among the rarest of some notice, by inverse document frequency over the
notices.  Each place of such a word says where a notice would begin; where two words of one
notice agree on that, give or take a few words, its mandatory key phrases are compared: they
must follow in order, with as many words between them as in the notice, some more, or fewer.  The rarest
words come from the key phrases, so the index loses no notice whose key phrases are there.
The work stays within each row: texts are never shuffled.

Defined results for unusual input:

* null and empty texts have no words, no places and score 0;
* texts of any length are searched whole, each notice at every place;
* repeated rows give equal results; an empty table gives an empty one;
* only ``doc_id`` and ``text`` are read, so other columns never clash.
"""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


class Notice(NamedTuple):
    """Words of a licence notice; the phrases in brackets are mandatory."""

    label: str
    text: str


#: Phrases whose places are counted.
PHRASES = [
    Notice("cc-by", "[cc by]"),
    Notice("gpl", "[general public license]"),
    Notice("reserved", "[all rights reserved]"),
]

#: So many words more than in the notice may stand between two key phrases.
SLACK = 3

#: So many of a notice's rarest key words are looked up.
LOOKED_UP = 2


def _gnu_header(name: str, version: str) -> str:
    return (
        f"this program is free software you can redistribute it and or modify it under the terms of the {name} "
        f"as published by the free software foundation either {version} of the license or at your option any "
        "later version"
    )


#: Usual wordings of licence notices: short mentions, headers of files, and identifiers.
NOTICES = [
    Notice("apache-2.0", "licensed under the [apache license] version [2 0]"),
    Notice(
        "apache-2.0",
        "licensed under the [apache license] version [2 0] the license you may not use this file except in "
        "compliance with the license you may obtain a copy of the license at",
    ),
    Notice("apache-2.0", "[spdx license identifier] [apache 2 0]"),
    Notice("mit", "released under the [mit license]"),
    Notice("mit", "[permission is hereby granted free of charge] to any person obtaining a copy"),
    Notice(
        "mit",
        "[permission is hereby granted free of charge] to any person obtaining a copy of this software and "
        "associated documentation files the software to deal in the software without restriction",
    ),
    Notice("mit", "[spdx license identifier] [mit]"),
    Notice("gpl-2", "licensed under the [gnu general public license] [version 2]"),
    Notice("gpl-3", "licensed under the [gnu general public license] [version 3]"),
    Notice("gpl-2", "licensed under the [gnu general public license] [v2]"),
    Notice("gpl-3", "licensed under the [gnu general public license] [v3]"),
    Notice("gpl-2", _gnu_header("[gnu general public license]", "[version 2]")),
    Notice("gpl-3", _gnu_header("[gnu general public license]", "[version 3]")),
    Notice("gpl-2", "[spdx license identifier] [gpl 2 0]"),
    Notice("gpl-3", "[spdx license identifier] [gpl 3 0]"),
    Notice("lgpl", "licensed under the gnu [lesser general public license]"),
    Notice("lgpl", _gnu_header("gnu [lesser general public license]", "version 3")),
    Notice("lgpl", "[spdx license identifier] [lgpl]"),
    Notice("agpl", "licensed under the gnu [affero general public license]"),
    Notice("agpl", _gnu_header("gnu [affero general public license]", "version 3")),
    Notice("agpl", "[spdx license identifier] [agpl]"),
    Notice("cc-by-nc", "licensed under [cc by nc]"),
    Notice("cc-by-sa", "licensed under [cc by sa]"),
    Notice("cc-by-nd", "licensed under [cc by nd]"),
    Notice("cc0", "licensed under [cc0]"),
    Notice("bsd", "[redistribution and use in source and binary forms] with or without modification"),
    Notice(
        "bsd",
        "[redistribution and use in source and binary forms] with or without modification are permitted "
        "provided that the following conditions are met",
    ),
    Notice("bsd", "[spdx license identifier] [bsd]"),
    Notice("mpl-2.0", "subject to the terms of the [mozilla public license] v [2 0]"),
    Notice("mpl-2.0", "[spdx license identifier] [mpl 2 0]"),
    Notice("isc", "[permission to use copy modify and or distribute this software] for any purpose"),
    Notice("unlicense", "this is free and unencumbered software [released into the public domain]"),
]


class KeyPhrase(NamedTuple):
    """A key phrase and how many words at most may stand between the one before and it."""

    begin: int
    words: list[str]
    most: int


class Template(NamedTuple):
    """A notice's words and key phrases; ``rare`` are places of its rarest key words, in the first phrase first."""

    label: str
    words: list[str]
    phrases: list[KeyPhrase]
    rare: list[int]

    @property
    def drift(self) -> int:
        """How far two key words may disagree on where the notice begins."""
        return sum(max(p.most - SLACK, SLACK) for p in self.phrases[1:])


def _key_phrases(text: str) -> tuple[list[str], list[KeyPhrase]]:
    words, phrases, begin, end = [], [], 0, 0
    for word in re.findall(r"\[|\]|\w+", text):
        if word == "[":
            begin = len(words)
        elif word == "]":
            phrases.append(KeyPhrase(begin, words[begin:], begin - end + SLACK if phrases else 0))
            end = len(words)
        else:
            words.append(word)
    return words, phrases


def read_notices(notices: Sequence[Notice]) -> list[Template]:
    """Each notice's key phrases and rarest key words, by inverse document frequency over all notices."""
    read = [_key_phrases(n.text) for n in notices]
    files = Counter(word for words, _ in read for word in set(words))
    templates = []
    for notice, (words, phrases) in zip(notices, read):

        def rarity(place: int) -> tuple:
            word = words[place]  # words of one or two letters are frequent in any text
            return len(word) > 2, math.log(len(notices) / files[word]), len(word), -place

        first = max(range(phrases[0].begin, phrases[0].begin + len(phrases[0].words)), key=rarity)
        others = {p.begin + k for p in phrases for k in range(len(p.words))} - {first}
        # one phrase alone is compared at once; agreement would only repeat that
        count = LOOKED_UP - 1 if len(phrases) > 1 or len(words) > len(phrases[0].words) else 0
        templates.append(Template(notice.label, words, phrases, [first, *sorted(others, key=rarity)[::-1][:count]]))
    return templates


def _literal(values: Sequence) -> Column:
    """A constant array, of arrays where the values are lists."""
    return F.array(*(_literal(v) if isinstance(v, list) else F.lit(v) for v in values))


def _postings(templates: Sequence[Template]) -> Column:
    """A constant map of each looked-up word to all its places in the notices."""
    looked_up = {t.words[place] for t in templates for place in t.rare}
    places = defaultdict(list)
    for number, template in enumerate(templates):
        for place, word in enumerate(template.words):
            if word in looked_up:
                first = F.lit(place == template.rare[0]).alias("first")
                places[word].append(F.struct(F.lit(number).alias("notice"), F.lit(place).alias("place"), first))
    return F.create_map(*(c for word in sorted(places) for c in (F.lit(word), F.array(*places[word]))))


def _agreeing(templates: Sequence[Template]) -> Column:
    """Votes of notices' rarest words with which another word of the notice agrees."""
    drift = _literal([t.drift for t in templates])
    alone = _literal([len(t.rare) == 1 for t in templates])

    def near(vote: Column, other: Column) -> Column:
        same = other["notice"] == vote["notice"]
        return F.coalesce(same & (F.abs(other["start"] - vote["start"]) <= F.get(drift, vote["notice"])), F.lit(False))

    # votes are sorted, so the next one on either side is the closest
    neighbours = lambda vote, i: near(vote, F.get("votes", i - 1)) | near(vote, F.get("votes", i + 1))
    return F.filter("votes", lambda vote, i: vote["first"] & (F.get(alone, vote["notice"]) | neighbours(vote, i)))


def _has_key_phrases(templates: Sequence[Template], vote: Column) -> Column:
    """Whether a notice's key phrases follow one another from where the vote puts the first."""
    phrases = F.array(*(
        F.array(*(F.struct(_literal(p.words).alias("words"), F.lit(p.most).alias("most")) for p in t.phrases))
        for t in templates
    ))
    begin = vote["start"] + F.get(_literal([t.phrases[0].begin for t in templates]), vote["notice"])

    def ends(end: Column, phrase: Column) -> Column:
        length = F.size(phrase["words"])
        places = F.sequence(end, end + phrase["most"])
        there = lambda place: (place >= 0) & (F.slice("words", F.greatest(place, F.lit(0)) + 1, length) == phrase["words"])
        return F.transform(F.filter(places, there), lambda place: place + length)

    # all places where the phrases so far can end
    after = lambda reached, phrase: F.array_distinct(F.flatten(F.transform(reached, lambda end: ends(end, phrase))))
    return F.size(F.aggregate(F.get(phrases, vote["notice"]), F.array(begin), after)) > 0


def _coverage(templates: Sequence[Template], vote: Column) -> Column:
    """The share of the notice's different words that stand around its place."""
    own = F.get(_literal([sorted(set(t.words)) for t in templates]), vote["notice"])
    length = F.get(_literal([len(t.words) + t.drift + SLACK for t in templates]), vote["notice"])
    begin = F.greatest(vote["start"] - SLACK, F.lit(0))
    near = F.slice("words", begin + 1, vote["start"] + length - begin)
    return F.size(F.array_intersect(own, near)) / F.size(own)


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """``doc_id``, the number of words, and the places, labels and score of licence notices.

    The score is the largest share of a found notice's words that stand near its key phrases.
    """
    templates = read_notices([*PHRASES, *notices])
    rare = sorted({t.words[place] for t in templates for place in t.rare})
    # the Kelvin sign is the one character that lower() would turn into an ASCII letter
    text = F.lower(F.replace(F.coalesce("text", F.lit("")), F.lit("\u212a"), F.lit("\u0138")))
    words = docs.select("doc_id", F.regexp_extract_all(text, F.lit(f"({WORD})"), 1).alias("words"))
    numbered = F.transform("words", lambda w, i: F.when(w.isin(rare), F.struct(i.alias("place"), w.alias("word"))))
    hits = words.withColumn("hits", F.array_compact(numbered))

    def votes(hit: Column) -> Column:
        return F.transform(
            F.element_at(_postings(templates), hit["word"]),
            lambda at: F.struct(at["notice"], (hit["place"] - at["place"]).alias("start"), at["first"]),
        )

    voted = hits.withColumn("votes", F.sort_array(F.flatten(F.transform("hits", votes))))
    agreed = voted.withColumn("agreed", _agreeing(templates))
    labels = _literal([t.label for t in templates])
    found = F.transform(
        F.filter("agreed", lambda vote: _has_key_phrases(templates, vote)),
        lambda vote: F.struct(
            F.get(labels, vote["notice"]).alias("label"),
            (vote["notice"] < len(PHRASES)).alias("counted"),
            vote["start"].cast("bigint").alias("first"),
            _coverage(templates, vote).alias("share"),
        ),
    )
    scanned = agreed.select("doc_id", F.size("words").cast("bigint").alias("n_words"), found.alias("every"))
    scanned = scanned.withColumn("base", F.filter("every", lambda place: place["counted"]))
    joined = lambda places: F.array_join(F.array_sort(F.array_distinct(F.col(places)["label"])), ",")
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min(F.col("base")["first"]).alias("first_word"),
        F.array_max(F.col("base")["first"]).alias("last_word"),
        joined("base").alias("base_labels"),
        joined("every").alias("labels"),
        F.coalesce(F.array_max(F.col("every")["share"]), F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in the whole documents table."""
    return scan_licenses(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")))
