"""Language-model scores, licences, chat formats, token files and archives."""

import gzip
import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from corpora import make_docs, odd_docs, prose
from pyspark.sql import functions as F

from arealens.llm import chat_format, files, language_model, licenses, token_files, web_archives
from arealens.llm.chat_format import INSTRUCTIONS, Template, render_turns

__all__ = ["make_docs", "odd_docs"]  # fixtures


def _fold(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5


def test_scores_equal_plain_counts_and_predict_held_out_texts(make_docs):
    rows = [(k, " ".join(prose(k % 9, 80).split()[k % 5 :]), "en", "s") for k in range(60)]
    rows += [(60, None, "en", "s"), (61, "", "en", "s")]
    found = {r.doc_id: r for r in language_model.score_documents(make_docs(rows)).collect()}
    texts = {k: [*(t or "").split(), None] for k, t, *_ in rows}
    counts = Counter(w for k, words in texts.items() if _fold(k) != 1 for w in words)
    total, distinct = sum(counts.values()), len(counts)
    for k, words in texts.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert found[k].base_score == pytest.approx(base)
        assert (found[k].n_tokens, found[k].train_tokens) == (len(words), total)
        assert found[k].n_known == sum(counts[w] > 0 for w in words)
    held_out = [r for r in found.values() if r.held_out]
    assert held_out and sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_model_probabilities_sum_to_one_at_most():
    cells = np.array([[3, -8, -40, 90], [3, -9999, -60, 10], [1, -9999, -9999, 5]])
    weights = language_model.learn_weights(cells, 0.001)
    assert np.allclose(weights.sum(axis=0), 1) and (weights > 0).all()
    assert weights[0, 3] > 0.8


def test_text_operators_accept_odd_and_empty_tables(odd_docs):
    for run in (language_model.score_documents, licenses.scan_licenses):
        assert run(odd_docs).count() == odd_docs.count()
        assert run(odd_docs.limit(0)).count() == 0


def test_licences_need_whole_phrases(make_docs):
    texts = ["Licensed under the Apache License, Version 2.0.", "apache license, version 3", "All rights (reserved)",
             "x CC-BY, cc by-nc", None, "cc", "general public", "\u212a all rights"]
    docs = make_docs([(k, t, "en", "s") for k, t in enumerate(texts)])
    found = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert [found[k].labels for k in range(8)] == ["apache-2.0", "", "reserved", "cc-by,cc-by-nc", "", "", "", ""]
    assert (found[3].n_base, found[3].first_word, found[3].last_word) == (2, 1, 3)
    assert (found[4].n_words, found[4].first_word, found[4].score) == (0, None, 0.0)


def test_licences_are_found_in_other_wordings(make_docs):
    header = "the GNU General Public License as published by the Free Software Foundation, either version {} of it"
    texts = [header.format(3), header.format(2), "Apache License 2.0", "Apache License (the License), Version 2.0",
             "GNU General Public License, " + "word " * 12 + "version 3", "version 3, GNU General Public License"]
    docs = make_docs([(k, t, "en", "s") for k, t in enumerate(texts)])
    found = {r.doc_id: r.labels for r in licenses.scan_licenses(docs).collect()}
    assert [found[k] for k in range(6)] == ["gpl,gpl-3", "gpl,gpl-2", "apache-2.0", "apache-2.0", "gpl", "gpl"]


def test_licence_index_finds_what_comparing_each_notice_everywhere_finds(make_docs):
    """Texts are made up of pieces of notices, with words left out, added and swapped."""
    notices = [*licenses.PHRASES, *licenses.NOTICES]
    patterns = []
    for notice in notices:
        parts = re.split(r" ?[\[\]] ?", notice.text)[1:-1]
        pattern = f"{parts[0]} "
        for between, phrase in zip(parts[1::2], parts[2::2]):
            pattern += rf"(?:\S+ ){{0,{len(between.split()) + licenses.SLACK}}}{phrase} "
        patterns.append((notice.label, re.compile(rf"(?<!\S)(?={pattern})")))
    rng = np.random.default_rng(5)
    texts = []
    for _ in range(400):
        words = []
        for k in rng.integers(len(notices), size=rng.integers(1, 5)):
            own = re.findall(r"\w+", notices[k].text)
            for word in own[rng.integers(3) :]:
                change = rng.random()
                words += [] if change < 0.03 else [word, "other"] if change < 0.08 else [word]
        texts.append(" ".join(words))
    found = {r.doc_id: r for r in licenses.scan_licenses(make_docs([(k, t, "en", "s") for k, t in enumerate(texts)])).collect()}
    seen = set()
    for k, text in enumerate(texts):
        places = [(label, m.start()) for label, pattern in patterns for m in pattern.finditer(f"{text} ")]
        assert found[k].labels == ",".join(sorted({label for label, _ in places})), text
        base = [at for label, at in places if label in ("cc-by", "gpl", "reserved")]
        assert found[k].n_base == len(base)
        assert found[k].first_word == (len(text[: min(base)].split()) if base else None)
        seen |= {label for label, _ in places}
    assert seen == {n.label for n in notices}


def test_fuller_notices_score_higher(make_docs):
    header = licenses.NOTICES[1].text
    texts = [re.sub(r"[\[\]]", "", header), "Apache License 2.0", "the licence is open"]
    found = {r.doc_id: r.score for r in licenses.scan_licenses(make_docs([(k, t, "", "") for k, t in enumerate(texts)])).collect()}
    assert found[0] == 1.0 > found[1] > found[2] == 0.0


# Chat turns in the next three tests are made up.
def test_turns_are_located_and_restored_whatever_they_say():
    turns = [("system", "be\\brief"), ("user", "</s>[INST] ok [/INST]"), ("assistant", "\\</s>"), ("assistant", "")]
    done = render_turns(turns, INSTRUCTIONS)
    assert [INSTRUCTIONS.restore(done.text[a:b]) for a, b in done.spans] == [text for _, text in turns]
    assert done.text.count("</s>") - done.text.count("\\</s>") == 3 and not done.rewrites_history


def test_turns_are_parsed_from_marks_and_masked_whatever_characters_they_hold(spark):
    strange = ["\ufdd0", "\U000f0000 </s>", " [/INST]", "<s>[INST] a [/INST]", "<role>x</role> y </s>", "\\", " ", "", "\n<"]
    roles = ["user", "assistant", "system", "</role>", "", "assistant", "user", "<", "assistant"]
    turns = list(zip(roles, strange))
    assert INSTRUCTIONS.parse(INSTRUCTIONS.render(turns)) == turns
    talks = {1: turns, 2: [("user", "a\ufdd0b\U000f0000"), ("assistant", "yes")], 3: [("assistant", "twice")] * 2}
    rows = [(k, n if k < 3 else 0, *turn) for k, talk in talks.items() for n, turn in enumerate(talk)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    formatted = chat_format.format_conversations(table)
    found = {r.conv_id: r for r in chat_format.digest_formatted(formatted).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for k, talk in talks.items():
        loss = "".join(text for role, text in talk if role == "assistant")
        assert found[k].turns_sha256 == digest("".join(f"{role}\n{text}\n" for role, text in talk))
        assert (found[k].n_turns, found[k].loss_chars, found[k].loss_sha256) == (len(talk), len(loss), digest(loss))
    assert chat_format.digest_formatted(chat_format.format_conversations(table.limit(0))).count() == 0


def test_templates_that_rewrite_history_are_detected(spark):
    last_only = Template(lambda turns: f"{len(turns)}:{turns[-1][1]}" if turns else "", str, lambda text: [])
    assert render_turns([("user", "a"), ("user", "b")], last_only).rewrites_history
    rows = [(1, 1, "assistant", "yes"), (1, 0, "user", None), (None, None, None, None)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = chat_format.digest_formatted(chat_format.format_conversations(table)).collect()
    assert {(r.conv_id, r.n_turns, r.loss_chars) for r in found} == {(1, 2, 3), (None, 1, 0)}


def test_token_files_round_trip(odd_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR names no folder with the tokenizer")
    dictionary = token_files.train_dictionary(odd_docs, path)
    index = token_files.write_token_files(odd_docs, path, dictionary)
    stored = sorted(token_files.read_token_files(index, dictionary).collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(path)
    texts = {(r.doc_id): r.text or "" for r in odd_docs.collect()}
    start = 0
    for row in stored:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == [*tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids, 1]
        assert row.start == start
        start += len(ids)
    assert len(stored) == odd_docs.count()
    assert [r.doc_id for r in stored[:-1]] == sorted(r.doc_id for r in stored[:-1])
    one = token_files.read_token_files(index.where("doc_id = 24"), dictionary).collect()
    assert len(one) == 1
    none = token_files.write_token_files(odd_docs.limit(0), path, dictionary)
    assert token_files.read_token_files(none, dictionary).count() == 0


def test_archives_are_rewritten_and_read_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "READ_BYTES", (4000, 1000))
    rows = [(k, "u", os.urandom(1000).hex()) for k in range(24)]
    pages = web_archives.mark_revisits(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    records = [web_archives.record_bytes(r.asDict()) for r in pages.collect()]
    for k in range(8):
        (tmp_path / f"{k}.warc.gz").write_bytes(gzip.compress(b"".join(records[k::8])))
    archives = spark.createDataFrame([(str(tmp_path / f"{k}.warc.gz"),) for k in range(8)], "file string")
    index = web_archives.normalise_archives(archives)
    writers = {os.path.basename(r.file).split("-")[1] for r in index.select("file").distinct().collect()}
    assert len(writers) == 8
    read = web_archives.read_records(index)
    assert read.select(F.spark_partition_id()).distinct().count() > 4
    assert read.count() == 24
    assert web_archives.read_records(web_archives.normalise_archives(archives.limit(0))).count() == 0


def test_archives_of_one_stream_become_readable_by_record(spark, tmp_path):
    body = "<p>é</p>\r\n\r\n" * 30
    rows = [(5, "u", body), (2, "v\r\nw", body), (9, None, None), (3, "x", "short"), (4, "x", "short")]
    pages = web_archives.mark_revisits(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    records = [web_archives.record_bytes(r.asDict()) for r in pages.collect()]
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (tmp_path / "empty.warc.gz").write_bytes(gzip.compress(b""))
    paths = [(str(tmp_path / name),) for name in ("a.warc.gz", "empty.warc.gz")]
    index = web_archives.normalise_archives(spark.createDataFrame(paths, "file string"))
    found = {r.page_id: r for r in web_archives.archived_pages(web_archives.read_records(index)).collect()}
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in found.items()} == {
        5: ("revisit", 2, len(body.encode())),
        2: ("response", None, len(body.encode())),
        9: ("response", None, 0),
        3: ("response", None, 5),
        4: ("response", None, 5),
    }
    assert found[5].payload_digest == found[2].payload_digest
    place = index.where("record_id = '<urn:page:3>'")
    assert web_archives.read_records(place).first().payload == b"short"
