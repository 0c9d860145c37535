"""Corpus operators against brute-force versions, and on nulls, empty texts and repeated rows."""

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from worklens.llm import licence_scan
from worklens.llm.decontaminate import mark_benchmark_passages
from worklens.llm.licence_scan import find_licences
from worklens.llm.mixing import mix_sources
from worklens.llm.near_copies import group_near_copies
from worklens.llm.quality_rules import judge_quality
from worklens.llm.repeated_lines import drop_lines, repeated_lines
from worklens.llm.repeated_passages import drop_repeated_passages
from worklens.llm.secret_scan import BASE_RULES, find_secrets, trigram_condition
from worklens.llm.shards import best_fit_decreasing, pack_into_shards

SCHEMA = "doc_id bigint, text string, lang string, source string, id string, line int, n_words string, kept string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text)


def words(text):
    return WORD.findall(lower(text or ""))


def make_texts():
    """Texts made up for the tests: copies, near copies, shared passages, odd characters."""
    lot = random.Random(5)
    vocabulary = ["".join(lot.choices("abcdefgé", k=lot.randint(2, 7))) for _ in range(400)]
    sentence = lambda: " ".join(lot.choices(vocabulary, k=lot.randint(6, 14))).capitalize() + "."
    texts = ["\n".join(" ".join(sentence() for _ in range(3)) for _ in range(4)) for _ in range(25)]
    passage = " ".join(sentence() for _ in range(7))
    near = texts[0].split(" ")
    near[7] = "changed"
    texts += [texts[0], " ".join(near), texts[3], texts[1] + "\n" + passage, passage + "\n" + texts[2]]
    # Made-up credentials.
    texts += ['x password="token=abc" secret=token: abcdefgh é API_KEY : Zz9+/_.=-', "AKIA" + "Z9" * 9 + " AKIAshort " + "0af" * 9]
    return texts + [None, "", " \n\t", "one", "!!! ??", "wörd " * 3000, "Released under the MIT License.\nplain"]


@pytest.fixture(scope="module")
def texts():
    return make_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 9 == 0 else "en", f"s{i % 3}", "x", 1, "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[0], (None, texts[4], None, None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def benchmark(spark, texts):
    items = [(1, " ".join(texts[5].split()[3:20])), (2, "one"), (10, None), (11, "..."), (None, texts[6][:90])]
    return spark.createDataFrame(items, "item_id bigint, text string")


def test_benchmark_passages(docs, benchmark, texts):
    windows = {}
    for item in benchmark.collect():
        w = words(item.text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k:k + 10]), set()).add(item.item_id)
    for row in mark_benchmark_passages(docs, benchmark).collect():
        w, hit, items = words(row.text), set(), set()
        for window, of in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    items |= of - {None}
        ids = ",".join(sorted(map(str, items)))
        assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (len(w), len(hit), len(items), bool(hit))
        assert row.items_sha256 == hashlib.sha256(ids.encode()).hexdigest()
        assert sum(s.end - s.first for s in row.hit_spans) == len(hit)


def test_quality_statistics(docs, texts):
    of_text = {i: t for i, t in enumerate(texts)} | {None: texts[4]}
    rows = judge_quality(docs).collect()
    assert len(rows) == docs.count()
    for row in rows:
        text = of_text[row.doc_id] or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen = Counter(tuple(w[k:k + 3]) for k in range(len(w) - 2))
        repeated = {k + j for k in range(len(w) - 2) if seen[tuple(w[k:k + 3])] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))
        assert not (row.base_failed and row.kept)


def test_quality_of_a_small_unusual_source(spark):
    lot = random.Random(8)
    word = lambda: "".join(lot.choices("abcdefgh", k=lot.randint(2, 8)))
    prose = [" ".join(word() for _ in range(80)) + "." for _ in range(300)]
    tables = [" | ".join(word() for _ in range(lot.randint(60, 90))) for _ in range(60)]
    rows = [(t, "en", "prose") for t in prose + tables[:1]] + [(t, "en", "tables") for t in tables]
    judged = judge_quality(spark.createDataFrame(rows, "text string, lang string, source string"))
    kept = {(r.source, r.n_symbols > 0): r.share for r in judged.groupBy("source", "n_symbols").agg(
        F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept == {("prose", False): 1, ("prose", True): 0, ("tables", True): 1}


def test_near_copies(docs, texts):
    sets = {}
    for i, text in enumerate(texts):
        if w := words(text):
            sets[i] = Counter(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4)))
    group = {i: i for i in range(len(texts))}
    for i in sets:
        for j in sets:
            if j < i and sum((sets[i] & sets[j]).values()) >= 0.8 * sum((sets[i] | sets[j]).values()):
                group = {k: min(group[i], group[j]) if g in (group[i], group[j]) else g for k, g in group.items()}
    rows = group_near_copies(docs).collect()
    assert len(rows) == docs.count()
    assert all(row.group_id == group.get(row.doc_id) for row in rows)
    assert group[26] == group[25] == 0


def test_repeated_lines(docs, texts):
    rows = {r.doc_id: r for r in repeated_lines(docs).collect()}
    seen, variants = set(), set()
    for i, text in enumerate(texts):
        expected = []
        for number, line in enumerate((text or "").split("\n")):
            w = tuple(line.lower().split())
            if not w:
                continue
            own = {(w[:k], w[k + j:]) for k in range(len(w) + 1) for j in (0, 1) if k + j <= len(w)} if 8 <= len(w) < 100 else set()
            if w in seen or own & variants:
                expected.append(number)
            seen.add(w)
            variants |= own
        assert rows[i].repeated == expected, i
    assert rows[None].repeated == []
    unique = docs.where("doc_id > 0")
    kept = {r.doc_id: r.text for r in drop_lines(unique, repeated_lines(unique)).collect()}
    assert kept[1] == texts[1] and kept[28] == texts[28].rsplit("\n", 1)[1]


def test_repeated_passages(docs, texts):
    rows = {r.doc_id: r for r in drop_repeated_passages(docs).collect()}
    passage = texts[28].rsplit("\n", 1)[1]
    assert rows[25].text == rows[27].text == "" and rows[0].text == texts[0]
    assert passage in rows[28].text + "\n" and passage not in rows[29].text
    assert rows[None].text == texts[4] and rows[32].text is None and rows[33].text == ""


def test_repeated_passages_with_short_ends(spark):
    sentence = lambda name, n: " ".join(f"{name}{k}" for k in range(n)) + "."
    passage = " ".join([sentence("a", 12), sentence("b", 12), sentence("c", 5)])
    own = [sentence(name, 30) for name in "xyz"]
    texts = [passage, passage, f"{own[0]} {passage} {own[1]}", f"{sentence('d', 3)} {passage}\n{own[2]}"]
    rows = drop_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    left = {r.doc_id: r.text.split() for r in rows}
    assert left == {0: passage.split(), 1: [], 2: f"{own[0]} {own[1]}".split(), 3: f"{sentence('d', 3)} {own[2]}".split()}


def test_secrets(docs, texts):
    python = {"assign": re.compile(BASE_RULES[0].pattern, re.A), "access": re.compile("AKIA[A-Z0-9]+"), "hex": re.compile("[0-9a-f]+")}
    for row in find_secrets(docs, BASE_RULES).collect():
        text = texts[4 if row.doc_id is None else row.doc_id] or ""
        expected = sorted((m.start(), rank, m.end(), rule.kind) for rank, rule in enumerate(BASE_RULES)
                          for m in python[rule.kind].finditer(text) if len(m[rule.group]) >= rule.least)
        assert [tuple(s) for s in row.secrets] == expected
    assert trigram_condition("[a-z]+x?") == [] and trigram_condition("ABCD|bcde") == [[["abc", "bcd"], ["bcd", "cde"]]]


def test_shards(docs, texts):
    rows = pack_into_shards(docs, shards=4).collect()
    assert len(rows) == docs.count()
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert shard < 4 and slots == list(range(len(slots)))
    of_text = {}
    for r in rows:
        text = texts[4 if r.doc_id is None else r.doc_id]
        assert r["size"] == len((text or "").encode()) + 16
        assert r.text_crc32 == (None if text is None else zlib.crc32(text.encode()))
        of_text.setdefault(text, set()).add(r.shard)
    assert all(len(s) == 1 for t, s in of_text.items() if len(t or "") < 5000)
    plan = best_fit_decreasing([(6, 2), (4, 1), (3, 3), (1, 1)], 10)
    assert max(shard for _, shard, _, _ in plan) == 2


def test_mixing_meets_targets(spark):
    rows = [(i, "word " * 20, "en", "web" if i % 4 else "book") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    kept = mix_sources(docs, targets={"source": {"web": 0.8, "book": 0.2}}).where("kept").groupBy("source").count().collect()
    counts = {r.source: r["count"] for r in kept}
    # 85 % of 4,000 documents of one length, four fifths of them from the web.
    assert abs(counts["book"] - 680) < 80 and abs(counts["web"] - 2720) < 80


def test_licences(docs, texts):
    rows = {r.doc_id: r.licences for r in find_licences(docs).collect()}
    assert [(x.line, x.family) for x in rows[len(texts) - 1]] == [(0, "mit")]
    assert sum(map(len, rows.values())) == 1


def test_wrapped_licences(spark):
    bsd = """/*
 * Copyright (c) 2001 Example
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions
 * are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 */
int main() {}"""
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
import sys"""
    plain = "\n".join(f"An ordinary line about the weather of day {i} and what it was like." for i in range(60))
    several = "one line\nReleased under the MIT License.\nReleased under the MIT License.\nand more"
    docs = spark.createDataFrame(list(enumerate([bsd, gpl, plain, several, plain + "\n" + gpl])), "doc_id bigint, text string")
    found = {r.doc_id: [(x.line, x.family) for x in r.licences] for r in find_licences(docs).collect()}
    assert found == {0: [(3, "bsd")], 1: [(0, "gpl")], 2: [], 3: [(1, "mit"), (2, "mit")], 4: [(60, "gpl")]}


def test_licence_model_learns_from_all_paragraphs(spark, monkeypatch):
    stored = {}
    written = licence_scan.written
    monkeypatch.setattr(licence_scan, "written", lambda df, name: stored.setdefault(name, written(df, name)))
    licence_scan.train(spark.range(5_000).selectExpr("concat('Ordinary paragraph number ', id) AS paragraph"))
    assert stored["ordinary"].count() == 5_000


def test_licences_in_other_wordings(spark):
    # Made-up notices whose wording is close to the customary one, one of them in very short lines.
    mit = ("Permission is granted hereby, free of charge, to any person who is obtaining a copy of this software "
           "and associated documentation files, to deal in it without restriction")
    narrow = "intro\n\n" + "\n".join("// " + " ".join(mit.split()[i:i + 2]) for i in range(0, len(mit.split()), 2)) + "\n\nend"
    mozilla = "This file is subject to the terms of the Mozilla Public License, v. 2.0, as is its documentation."
    near = "The public library is subject to the terms of the city. All persons may use its source of light."
    long = "A very long line about rivers and hills. " * 50_000 + "\n" + mozilla
    docs = spark.createDataFrame([(0, mit), (1, narrow), (2, mozilla), (3, near), (4, long), (5, mozilla), (5, narrow), (None, mit)],
                                 "doc_id bigint, text string")
    found = find_licences(docs).where("doc_id is not null").distinct().collect()
    assert {r.doc_id: [(x.line, x.family) for x in r.licences] for r in found} == {
        0: [(0, "mit")], 1: [(2, "mit")], 2: [(0, "mpl")], 3: [], 4: [(1, "mpl")], 5: [(0, "mpl"), (2, "mit")]}


def test_pipeline_with_null_and_repeated_ids(spark, tmp_path):
    lot = random.Random(4)
    text = lambda: " ".join("".join(lot.choices("abcdefgh", k=lot.randint(3, 7))) for _ in range(80))
    leaked = text()
    rows = [(i, text()) for i in range(20)] + [(None, text()) for _ in range(20)] + [(7, text()) for _ in range(5)]
    rows += [(50, leaked), (None, leaked)] + [(30, rows[3][1])] * 2 + [(31, rows[25][1])] + [rows[0]] * 3
    docs = spark.createDataFrame([(*r, "en", "web") for r in rows], "doc_id bigint, text string, lang string, source string")
    spark.createDataFrame([(1, leaked)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    after = lambda stage, table: Counter((r.doc_id, r.text) for r in stage(spark, table, str(tmp_path)).collect())

    assert after(corpus_pipeline.keep_good_texts, docs) == Counter(rows)
    single = Counter(rows[:20] + rows[20:25] + rows[26:45] + [rows[45], (31, rows[25][1])])
    assert after(corpus_pipeline.keep_one_copy, docs) == single
    assert after(corpus_pipeline.drop_benchmark_passages, docs) == Counter(r for r in rows if r[1] != leaked)
    balanced = after(corpus_pipeline.balance_sources, docs)
    assert any(i is None for i, _ in balanced) and all(n == Counter(rows)[r] for r, n in balanced.items())
    placed = corpus_pipeline.assign_shards(spark, docs, str(tmp_path)).collect()
    assert Counter((r.doc_id, r.text) for r in placed) == Counter(rows)
    assert len({(r.shard, r.slot) for r in placed}) == len(rows)


@pytest.mark.parametrize("operator", [
    repeated_lines, group_near_copies, pack_into_shards, find_secrets, drop_repeated_passages, judge_quality,
    find_licences, mix_sources, lambda d: mark_benchmark_passages(d, d, item="doc_id")])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pipeline_keeps_further_columns(spark, tmp_path):
    lot = random.Random(5)
    text = " ".join("".join(lot.choices("abcdefgh", k=lot.randint(3, 7))) for _ in range(80))
    docs = spark.createDataFrame(
        [(1, text, "en", "web", "x", 3, "many", "no", "mine", 8, 9, "k")],
        SCHEMA + ", _row string, shard int, group_id int, _key string")
    spark.createDataFrame([("a", "nothing that any of these documents would ever say in so many words")],
                          "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for rows in (docs, docs.limit(0)):
        out = rows
        for _, stage in corpus_pipeline.STAGES:
            if stage is not corpus_pipeline.balance_sources:  # may draw no row of so few
                out = stage(spark, out, str(tmp_path))
        assert Counter(out.columns) == Counter([*docs.columns, "slot"])
        assert [(r._row, r.n_words, r.group_id, r._key, r.shard) for r in out.collect()] == [
            ("mine", "many", 9, "k", 0)] * rows.count()
