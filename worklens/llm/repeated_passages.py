"""Remove passages that stand in several documents, or several times in one.

A span is a run of consecutive sentences of at least 20 words together. The shortest
ones from each sentence on, and up to each sentence, cover a passage to both its ends.
They are hashed and joined over all documents; the first document that has one keeps it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.llm.words import Texts, find_words, mix, text_runs

SPAN_WORDS = 20
STOPS = np.isin(np.arange(256), list(b".!?"))
SPACES = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
FACTOR = 0xD6E8FEB86659FD93


def _powers(factor: int, n: int) -> np.ndarray:
    powers = np.full(n, factor, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


class Sentences:
    """Sentences of consecutive texts; text ``i`` has those from ``of_text[i]`` to ``of_text[i + 1]``.

    A sentence ends at ``.``, ``!`` or ``?`` before white space, or with the line.
    What holds no word belongs to the sentence before it.
    """

    def __init__(self, texts: Texts):
        data = texts.data
        self.words = words = find_words(texts)
        ends = data == 10
        ends[:-1] |= STOPS[data[:-1]] & SPACES[data[1:]]
        after = np.searchsorted(np.flatnonzero(ends), words.starts)
        text = words.text_of_word()
        new = np.ones(len(after), bool)
        new[1:] = (after[1:] != after[:-1]) | (text[1:] != text[:-1])
        self.first_word = np.append(np.flatnonzero(new), len(after))
        self.of_text = np.searchsorted(self.first_word[:-1], words.first)
        self.begin = words.starts[self.first_word[:-1]]

    def spans(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text, first sentence, end and hash of the shortest spans that begin or end at each sentence."""
        number = np.arange(len(self.first_word) - 1)
        text = np.repeat(np.arange(len(self.of_text) - 1), np.diff(self.of_text))
        end = np.searchsorted(self.first_word, self.first_word[:-1] + SPAN_WORDS)
        begin = np.searchsorted(self.first_word, self.first_word[1:] - SPAN_WORDS, "right") - 1
        onward, back = end <= self.of_text[text + 1], begin >= self.of_text[text]
        # A span that is the shortest from its first sentence on is there already.
        back[back] = end[begin[back]] != number[back] + 1
        first = np.concatenate([number[onward], begin[back]])
        end = np.concatenate([end[onward], number[back] + 1])
        text = np.concatenate([text[onward], text[back]])
        hashes = self.words.hashes
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers(FACTOR, len(hashes)), dtype=np.uint64)])
        a, b = self.first_word[first], self.first_word[end]
        inverse = _powers(pow(FACTOR, -1, 1 << 64), len(hashes) + 1)
        return text, first, end, mix((total[b] - total[a]) * inverse[a] + (b - a).astype(np.uint64))


def passage_spans(docs: DataFrame) -> DataFrame:
    """(id, first, end, span, again) of every span; ``again``: the text had it before."""
    def run(batches):
        for batch in batches:
            for texts in text_runs(batch.column(1)):
                found = Sentences(texts)
                text, first, end, span = found.spans()
                order = np.lexsort((first, span, text))
                again = np.zeros(len(span), bool)
                again[order[1:]] = (span[order[1:]] == span[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
                ids = batch.column(0).slice(texts.rows.start, len(texts.offsets) - 1).take(pa.array(text))
                base = found.of_text[text]
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array((first - base).astype(np.int32)), pa.array((end - base).astype(np.int32)),
                     pa.array(span.view(np.int64)), pa.array(again)], names=["id", "first", "end", "span", "again"])

    return docs.mapInArrow(run, "id bigint, first int, end int, span bigint, again boolean")


def drop_repeated_passages(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut out of the texts.

    Each span stays in the document with the smallest id, at its first place
    there; all sentences of its other occurrences go. Adds ``n_sentences`` (before)
    and ``n_removed``, replacing columns of these names. Every row stays: a text
    that is repeated whole becomes empty, null texts stay null. ``doc_id`` holds
    integers; rows that share an id are one document. Rows without an
    id stay as they are.
    """
    rows = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text")).where("id is not null")
    spans = passage_spans(rows)
    shared = (spans.groupBy("span").agg(F.min("id").alias("owner"), F.max("id").alias("last"),
                                        F.max("again").alias("twice")).where("owner < last or twice"))
    covered = (spans.join(shared.select("span", "owner"), "span").where("again or id != owner")
               .groupBy(F.col("id").alias("_id")).agg(F.collect_set(F.struct("first", "end")).alias("_covered")))
    joined = docs.join(covered, F.col(doc_id).cast("bigint") == F.col("_id"), "left").drop("_id")

    return _cut(joined, text)


def _cut(joined: DataFrame, text: str) -> DataFrame:
    from pyspark.sql.types import StructType

    kept = [c for c in joined.columns if c not in ("n_sentences", "n_removed", "_covered")]
    schema = StructType([joined.schema[c] for c in kept] + list(StructType.fromDDL("n_sentences bigint, n_removed bigint")))

    def run(batches):
        for batch in batches:
            column, covered = (batch.column(batch.schema.get_field_index(c)) for c in (text, "_covered"))
            for texts in text_runs(column):
                found = Sentences(texts)
                part = slice(texts.rows.start, texts.rows.stop)
                out = column.slice(part.start, part.stop - part.start).to_pylist()
                removed = np.zeros(len(out), np.int64)
                for i in np.flatnonzero(covered.slice(part.start, len(out)).is_valid().to_numpy(zero_copy_only=False)):
                    own = slice(found.of_text[i], found.of_text[i + 1])
                    gone = np.zeros(own.stop - own.start, bool)
                    for span in covered[part.start + int(i)].as_py():
                        gone[span["first"]:span["end"]] = True
                    borders = np.append(found.begin[own], texts.offsets[i + 1])
                    pieces = [texts.data[texts.offsets[i]:borders[0]]]
                    pieces += [texts.data[a:b] for a, b, x in zip(borders[:-1], borders[1:], gone) if not x]
                    out[i] = np.concatenate(pieces).tobytes().decode() if not gone.all() else ""
                    removed[i] = gone.sum()
                columns = [batch.column(batch.schema.get_field_index(c)).slice(part.start, len(out)) for c in kept]
                columns[kept.index(text)] = pa.array(out, column.type)
                yield pa.RecordBatch.from_arrays(
                    columns + [pa.array(np.diff(found.of_text)), pa.array(removed)], names=kept + ["n_sentences", "n_removed"])

    return joined.mapInArrow(run, schema)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``documents`` without the passages that an earlier document has too."""
    return drop_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
