"""Alignment of two tokenizers, against the tokens of whole texts put together byte by byte."""

import os
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import pytest

from worklens.llm import token_alignment
from worklens.llm.token_alignment import BYTE_LEVEL, PIECES, align_tokens, byte_of_letter, refined_ends

SCHEMA = "doc_id bigint, text string, pair string, n_a string, chunk int"


@pytest.fixture(scope="module")
def folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no tokenizers")
    return os.environ["TOKENIZER_DIR"]


def aligned(rows, folder):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(os.path.join(folder, BYTE_LEVEL))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, PIECES))
    letter, found, held = byte_of_letter(), [], Counter()
    for doc, text in rows:
        groups = []
        if text:
            a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
            a_bytes = [bytes(letter[c] for c in first.id_to_token(i)) for i in a]
            b_bytes = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                       else second.id_to_piece(i).replace(chr(0x2581), " ").encode() for i in b]
            if b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
                a_ends, b_ends = ({end: k for k, end in enumerate(accumulate(map(len, x)), 1)} for x in (a_bytes, b_bytes))
                i = j = 0
                for end in sorted(a_ends.keys() & b_ends.keys()):
                    groups.append((a[i:a_ends[end]], b[j:b_ends[end]]))
                    i, j = a_ends[end], b_ends[end]
        links = Counter((x, y) for a, b in groups for x in a for y in b)
        held.update(links.keys())
        found.append((doc, groups, links))
    most = Counter()
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    for doc, groups, links in found:
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        yield (doc, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(links.values()),
               sum(n for x, n in links.items() if held[x] == most[x[0]]), sum(n * held[x] for x, n in links.items()),
               sha256(text.encode()).hexdigest() if groups else "")


def test_equals_whole_texts(spark, folder):
    spaces = "".join(map(chr, [0x20, 0x20, 0x0A, 0x09, 0x0D, 0xA0, 0x3000, 0x1C, 0x200B]))
    texts = ["Plain words, plain words; don't stop.", " leading", "two  spaces\n\n next \n line\t tab  ", "x;\r\n}\r\n", "a\n  b\n",
             *[f"one{s}two {s}three{s} four{s}{s}five" for s in spaces], "<s> <|endoftext|> </s> <0x41>", f"mark {chr(0x2581)} mark",
             "naïve ﬁne ① 😀😀👩‍👩‍👧 漢字かな " + chr(0x12CF2), "=" * 999 + "-" * 77, "é" * 50, None, "", " ", "\n", "a\x00b", "word " * 60_000 + "end"]
    rows = [(i, t, "x", "y", 1) for i, t in enumerate(texts)] + [(0, texts[0], None, None, None), (None, texts[1], "", "", 0)]
    found = [tuple(r) for r in align_tokens(spark.createDataFrame(rows, SCHEMA), folder).collect()]
    assert sorted(found, key=str) == sorted(aligned([r[:2] for r in rows], folder), key=str)


def test_single_space_at_the_end(spark, folder):
    rows = list(enumerate(["word ", "two words ", "a\n ", "a \n", "word", ". ", "漢字 "]))
    found = align_tokens(spark.createDataFrame(rows, "doc_id bigint, text string"), folder).collect()
    assert sorted(map(tuple, found)) == sorted(aligned(rows, folder))
    assert all(row.n_a for row in found)


def test_empty_table(spark, folder):
    assert align_tokens(spark.createDataFrame([], SCHEMA), folder).collect() == []


def test_tokens_within_a_character_end_by_their_bytes():
    assert refined_ends([(0, 2), (2, 6), (2, 6), (6, 7)], [b"ab", b"\xf0\x9f", b"\x98\x80", b"c"]) == [2, 4, 6, 7]


def test_memory_is_bounded_by_parts(folder, monkeypatch):
    known, sizes = token_alignment.Aligner(folder), []

    class Recorder:
        def encode_batch(self, words, **options):
            sizes.append(sum(map(len, words)))
            return first.encode_batch(words, **options)

    first, known.a = known.a, Recorder()
    texts = [" ".join(f"word{i * k}" for i in range(3000)) for k in range(1, 9)] + [None, "", "word1 word1"]
    monkeypatch.setattr(token_alignment, "LETTERS_AT_ONCE", 10_000)
    monkeypatch.setattr(token_alignment, "WORDS_AT_ONCE", 5_000)
    in_parts = token_alignment._align(known, list(range(len(texts))), texts)
    assert len(sizes) > 10 and max(sizes) < 10_100
    monkeypatch.undo()
    assert in_parts == token_alignment._align(token_alignment.Aligner(folder), list(range(len(texts))), texts)


def test_rows_hold_a_bounded_part_of_the_texts(spark, folder):
    docs = spark.range(0, 12, 1, 1).selectExpr("id AS doc_id", "repeat(concat('word', id, ' '), 40000) AS text")
    sizes = [len(r.doc_id) for r in token_alignment._chunks(docs, folder).select("doc_id").collect()]
    assert sum(sizes) == 12 and max(sizes) <= 5
