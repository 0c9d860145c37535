"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter
from zlib import crc32

from worklens.llm.spelling import group_spellings

SCHEMA = "doc_id bigint, text string, word string, form int, n int"


def near(a, b):
    a, b = sorted((a, b), key=len)
    return a != b and len(b) <= len(a) + 1 and any(
        a[:i] + a[i + (len(a) == len(b)):] == b[:i] + b[i + 1:] for i in range(len(b)) if len(b) < 99 or i == len(a))


def test_forms_equal_those_of_all_pairs(spark):
    lot = random.Random(2)
    words = ["".join(lot.choices("abcÀéz", k=lot.randint(4, 7))) for _ in range(60)]
    words += [w[:k] + lot.choice("abz") + w[k + lot.randint(0, 1):] for w in words for k in (0, 3)] + ["aaaaa", "aaaaaa", "STRASSE", "straße"]
    texts = [" ".join(lot.choices(words, weights=[1 + i % 17 for i in range(len(words))], k=60)) for _ in range(60)]
    long = "ab" * 70_000
    texts += [None, "", "1 2 3", f"{long} {long}a {long} {long}a", f"{long},{long}a"]
    rows = [(i, t, "x", 1, None) for i, t in enumerate(texts)] + [(0, texts[0], None, None, None), (None, texts[1], "", 0, 0)]

    counts = Counter()
    for doc, text, *_ in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in word)
            check = crc32(f"{'' if doc is None else doc}:{word}".encode())
            if check % 97 == 0:
                word = word[:check % len(word)] + word[check % len(word) + 1:]
            counts[word] += len(word) >= 5
    counts = {w: n for w, n in counts.items() if n >= 3}
    forms, close = {}, {w: [v for v in counts if near(w, v)] for w in counts}
    for w, others in close.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(word):
        return root(forms[word]) if forms[word] else word

    expected = {(w, forms[w], root(w), counts[w], len(close[w]), counts.get(forms[w])) for w in counts}
    assert {tuple(r) for r in group_spellings(spark.createDataFrame(rows, SCHEMA)).collect()} == expected
    assert sum(f is not None for f in forms.values()) > 20


def test_empty_table(spark):
    assert group_spellings(spark.createDataFrame([], SCHEMA)).collect() == []
