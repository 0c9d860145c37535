"""Alignment of two tokenizers over a corpus: which tokens of one stand for which of the other.

The tokens' spans as the tokenizers report them are coarse cuts: several tokens may share one
character, and byte-fallback tokens have empty spans. The tokens' decoded bytes refine these.
Neither tokenizer has tokens that reach over the end of a word, so the alignment of a word
is worked out once and serves all its occurrences in a task.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from hashlib import sha256
from itertools import accumulate, chain, groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.llm.store import written
from worklens.llm.words import text_runs

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: A single space at the end stays with the last word, as the second tokenizer would take it for the one that it puts first.
WORD = re.compile(r"[ \t\n]*[^ \t\n]+(?: \Z)?|[ \t\n]+\Z")
#: White space that the tokenizers may see otherwise; such texts are aligned as a whole.
OTHER_SPACE = re.compile("[%s]" % "".join(map(chr, [0x0B, 0x0C, 0x0D, *range(0x1C, 0x20), 0x85, 0xA0, 0x1680, 0x180E, *range(0x2000, 0x200C),
                                                   0x2028, 0x2029, 0x202F, 0x205F, 0x3000, 0xFEFF])))
#: Letters of the words whose alignments a worker keeps.
MOST_LETTERS = 5_000_000
#: Bytes of text that are aligned together. Their words and links take some fifty times that room.
TEXT_AT_ONCE = 1 << 20
#: Letters of new words that are aligned together.
LETTERS_AT_ONCE = 200_000
#: Words of whole documents whose links are added up together.
WORDS_AT_ONCE = 25_000

_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
_CHUNK = ("chunk bigint, doc_id array<bigint>, " + "".join(f"{c} array<bigint>, " for c in _COUNTS)
          + "groups_sha256 array<string>, n_pairs array<bigint>, place binary, times binary, pair binary, docs binary")


def byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: itself if printable, else the next letter from 256 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def refined_ends(spans: list[tuple[int, int]], tokens: list[bytes]) -> list[int]:
    """Byte offsets where tokens end: their spans' where those fit the tokens' bytes, else counted in bytes."""
    ends, at = [], 0
    for (begin, end), token in zip(spans, tokens):
        at = end if begin == at and end - begin == len(token) else at + len(token)
        ends.append(at)
    return ends


class Aligner:
    """Both tokenizers, and the alignments of the words seen so far."""

    def __init__(self, folder: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(os.path.join(folder, BYTE_LEVEL))
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=os.path.join(folder, PIECES))
        letter = byte_of_letter()
        self.a_bytes = [b""] * (1 + max(self.a.get_vocab(with_added_tokens=True).values()))
        for token, i in self.a.get_vocab(with_added_tokens=False).items():
            if all(c in letter for c in token):
                self.a_bytes[i] = bytes(letter[c] for c in token)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.a_size, self.b_size = (np.array([len(t) for t in tokens]) for tokens in (self.a_bytes, self.b_bytes))
        numbers = np.array([str(i) for i in range(max(len(self.a_bytes), len(self.b_bytes)))], "S")
        self.digits = numbers.view(np.uint8).reshape(len(numbers), -1)
        self.words_apart = not any(re.search("[^▁][▁ \t\n]|▁[\t\n]", p) for p in pieces)
        self.space = self.b.piece_to_id("▁")
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.letters, self.groups, self.ends = 0, bytearray(), array("q", [0])
        self.counts, self.first, self.pair, self.times = array("q"), array("q", [0]), array("q"), array("q")

    def words(self, text: str) -> list[str]:
        return [text] if OTHER_SPACE.search(text) or not self.words_apart else WORD.findall(text)

    def learn(self, words: list[str]) -> None:
        """Align ``words``. Those with bytes that a tokenizer doesn't give back get -1 tokens."""
        # What the tokenizers return takes many times the room of the words, so they get a few at a time.
        for _, some in groupby(zip(words, accumulate(map(len, words))), lambda x: x[1] // LETTERS_AT_ONCE):
            self._learn([w for w, _ in some])

    def _learn(self, words: list[str]) -> None:
        self.number.update(zip(words, range(len(self.number), len(self.number) + len(words))))
        self.letters += sum(map(len, words))
        # The second tokenizer puts a space first; it stands for that of the word, or is left out.
        found = zip(words, self.a.encode_batch(words, add_special_tokens=False),
                    self.b.encode([w[1:] if w[0] == " " else w for w in words], out_type=int, num_threads=1))
        ids = []
        for word, a, b in found:
            a, b = a.ids, b[1:] if word[0] != " " and b[:1] == [self.space] else b
            same = b"".join([self.a_bytes[i] for i in a]) == b"".join([self.b_bytes[i] for i in b]) == word.encode()
            ids.append((a, b) if same else ([], []))
        size = np.array([(len(a), len(b)) for a, b in ids])
        a, b = (np.fromiter(chain.from_iterable(x[side] for x in ids), np.int64, size[:, side].sum()) for side in (0, 1))

        # Groups end where tokens of both end.
        a_ends, b_ends = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        cuts = np.intersect1d(a_ends, b_ends)
        a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        a_last, b_last = np.searchsorted(a_ends, cuts), np.searchsorted(b_ends, cuts)
        word = np.repeat(np.arange(len(words)), size[:, 0])[a_last]

        # Every distinct id of a group is linked with every distinct one of the other tokenizer there.
        (x, x_times), (y, y_times) = (np.unique(g << 32 | i, return_counts=True) for g, i in ((a_group, a), (b_group, b)))
        begin = np.searchsorted(y >> 32, np.arange(len(cuts) + 1))
        many = np.diff(begin)[x >> 32]
        at = _runs(begin[x >> 32], many)
        times = np.repeat(x_times, many) * y_times[at]
        owner = np.repeat(word[x >> 32], many)
        self.pair.frombytes((np.repeat(x << 32, many) | y[at] & 0xFFFFFFFF).tobytes())
        self.times.frombytes(times.tobytes())
        self.first.frombytes((self.first[-1] + np.cumsum(np.bincount(owner, minlength=len(words)))).tobytes())
        counts = np.column_stack([size, np.bincount(word, minlength=len(words)),
                                  np.bincount(owner, times, len(words)).astype(np.int64)])
        counts[size[:, 0] == 0] = -1
        self.counts.frombytes(counts.tobytes())

        # The ids as text, each with the mark that follows it; shorter numbers leave zero bytes, which are dropped.
        text = np.full((len(a) + len(b), self.digits.shape[1] + 1), ord(","), np.uint8)
        a_place = np.arange(len(a)) + np.searchsorted(b_group, a_group)
        b_place = np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")
        text[a_place, :-1], text[b_place, :-1] = self.digits[a], self.digits[b]
        text[a_place[a_last], -1], text[b_place[b_last], -1] = ord("|"), ord(";")
        ends = np.concatenate([[0], np.cumsum(np.count_nonzero(text, axis=1))])[np.cumsum(size.sum(axis=1))]
        self.ends.frombytes((len(self.groups) + ends).astype(np.int64).tobytes())
        self.groups += text[text > 0].tobytes()

    def groups_of(self, words: list[int]) -> bytes:
        """The groups of consecutive words as text."""
        return b"".join([self.groups[self.ends[n]:self.ends[n + 1]] for n in words])[:-1]


@lru_cache(maxsize=1)
def aligner(folder: str) -> Aligner:
    """One aligner per worker process; its words serve several tasks."""
    return Aligner(folder)


def _runs(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each ``begin`` on, ``size`` of them, end to end."""
    return np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())


def _align(known: Aligner, ids: list[int | None], texts: list[str | None]) -> list:
    """All columns of ``_CHUNK`` but the first for some documents."""
    if known.letters > MOST_LETTERS:
        known.forget()
    words = [known.words(" " + t) if t else [] for t in texts]
    new = {w for found in words for w in found if w not in known.number}
    known.learn(list(new))
    number = known.number
    used = [[number[w] for w in found] for found in words]
    del words, new
    size = np.array([len(u) for u in used], np.int64)
    word = np.fromiter(chain.from_iterable(used), np.int64, size.sum())
    doc = np.repeat(np.arange(len(used)), size)
    counts = np.frombuffer(known.counts, np.int64).reshape(-1, 4)[word]
    whole = size > 0
    whole[doc[counts[:, 0] < 0]] = False
    total = np.zeros((len(used), 4), np.int64)
    keep = whole[doc]
    np.add.at(total, doc[keep], counts[keep])
    hashes = [sha256(known.groups_of(u)).hexdigest() if w else "" for u, w in zip(used, whole)]

    first, pair, times = (np.frombuffer(x, np.int64) for x in (known.first, known.pair, known.times))
    word, doc = word[keep], doc[keep]
    distinct, word = np.unique(word, return_inverse=True)
    many = first[distinct + 1] - first[distinct]
    at = _runs(first[distinct], many)
    pairs, place = np.unique(pair[at], return_inverse=True)
    times, first = times[at], np.cumsum(many) - many

    # Links take far more room than words, so they are added up for a few documents at a time.
    n_pairs, docs, cells = np.zeros(len(used), np.int64), np.zeros(len(pairs), np.int64), [(b"", b"")]
    begins = np.flatnonzero(np.diff(doc, prepend=-1))
    begins = begins[np.flatnonzero(np.diff(begins // WORDS_AT_ONCE, prepend=-1))]
    for begin, end in zip(begins, [*begins[1:], len(doc)]):
        some = word[begin:end]
        at = _runs(first[some], many[some])
        cell, back = np.unique(np.repeat(doc[begin:end], many[some]) * len(pairs) + place[at], return_inverse=True)
        n_pairs += np.bincount(cell // len(pairs), minlength=len(used))
        docs += np.bincount(cell % len(pairs), minlength=len(pairs))
        cells.append(((cell % len(pairs)).astype(np.int32).tobytes(), np.bincount(back, times[at]).astype(np.int64).tobytes()))
    return [ids, *total.T.tolist(), hashes, n_pairs.tolist(), *map(b"".join, zip(*cells)), pairs.tobytes(), docs.tobytes()]


def _chunks(docs: DataFrame, folder: str) -> DataFrame:
    """Aligned documents, about ``TEXT_AT_ONCE`` of text in a row."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = to_arrow_schema(StructType.fromDDL(_CHUNK))

    def run(batches):
        known, chunk = aligner(folder), TaskContext.get().partitionId() << 32
        for batch in batches:
            for texts in text_runs(batch.column(1), TEXT_AT_ONCE):
                ids, body = (c.slice(texts.rows.start, texts.rows.stop - texts.rows.start).to_pylist() for c in batch.columns)
                row = [chunk, *_align(known, ids, body)]
                yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, schema)], names=schema.names)
                chunk += 1

    return docs.mapInArrow(run, _CHUNK)


def _pairs(batches):
    """(chunk, pair, docs) of each pair in a chunk."""
    for batch in batches:
        for chunk, pair, docs in zip(*(c.to_pylist() for c in batch.columns)):
            pair = np.frombuffer(pair, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pair), chunk)), pa.array(pair), pa.array(np.frombuffer(docs, np.int64))],
                                             names=["chunk", "pair", "docs"])


def _scored(batches):
    """One row per document, from its chunk and the counts of the chunk's pairs."""
    names = ["doc_id", *_COUNTS, "n_best", "count_sum", "groups_sha256"]
    for batch in batches:
        for row in range(len(batch)):
            value = {name: batch.column(name)[row] for name in batch.schema.names}
            pair = np.frombuffer(value["pair"].as_py(), np.int64)
            n, best = np.zeros(len(pair), np.int64), np.zeros(len(pair), bool)
            if value["counts"].is_valid:
                counts = value["counts"].values
                at = np.searchsorted(pair, counts.field("pair").to_numpy())
                n[at], best[at] = counts.field("n").to_numpy(), counts.field("best").to_numpy(zero_copy_only=False)
            place, times = np.frombuffer(value["place"].as_py(), np.int32), np.frombuffer(value["times"].as_py(), np.int64)
            size = value["n_pairs"].values.to_numpy()
            doc = np.repeat(np.arange(len(size)), size)
            sums = np.zeros((2, len(size)), np.int64)
            np.add.at(sums[0], doc, times * best[place])
            np.add.at(sums[1], doc, times * n[place])
            yield pa.RecordBatch.from_arrays([value[c].values for c in ["doc_id", *_COUNTS]] + [pa.array(sums[0]), pa.array(sums[1])]
                                             + [value["groups_sha256"].values], names=names)


def align_tokens(docs: DataFrame, folder: str, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of two tokenizers in ``folder`` correspond in every row of ``docs``.

    A text with a space before it is cut into groups where tokens of both (``n_a``, ``n_b``)
    end. Every token of a group is linked with every one of the other tokenizer there. The
    count of two linked ids is the number of rows that hold such a link. ``n_best`` counts the
    links whose count is the highest of their first id, ``count_sum`` adds up all links'
    counts. ``groups_sha256`` is the hash of the groups' ids.

    Null and empty texts, and texts that the tokens' bytes don't give back, have no tokens:
    their numbers are 0 and the hash is empty. Ids may be null or repeated, as each
    row stands for itself. Texts may have any length; an empty table gives an empty result.
    """
    chunks = written(_chunks(docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text)), folder), "aligned")
    held = chunks.select("chunk", "pair", "docs").mapInArrow(_pairs, "chunk bigint, pair bigint, docs bigint")
    counts = held.groupBy("pair").agg(F.sum("docs").alias("n")).withColumn("a", F.shiftright("pair", 32))
    counts = written(counts, "pair_counts")
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    counts = counts.join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    # A chunk holds a bounded part of the texts, so the list of its pairs is bounded too.
    asked = held.join(counts, "pair").groupBy("chunk").agg(F.collect_list(F.struct("pair", "n", "best")).alias("counts"))
    numbers = "".join(f"{c} bigint, " for c in [*_COUNTS, "n_best", "count_sum"])
    return (chunks.join(asked, "chunk", "left").mapInArrow(_scored, f"doc_id bigint, {numbers}groups_sha256 string")
            .withColumnRenamed("doc_id", doc_id))


def document_tokens(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """The alignment of both tokenizers over all ``documents``; their files lie in ``folder``, or where TOKENIZER_DIR says."""
    return align_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), folder or os.environ["TOKENIZER_DIR"])
