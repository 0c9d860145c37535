"""Find passages of a benchmark inside documents.

A passage counts when all words of a window of consecutive benchmark words stand
in a document in the same order. The search is a set join with a prefix filter:
since a match needs every word of a window, it needs the window's rarest word.
Documents look up only those words; a place where one is found fixes where the
window would begin and end, and the words there are then compared one by one.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.llm.words import Texts, find_words, with_text_columns

WINDOW_WORDS = 10
#: Windows held in memory at once. A larger benchmark is searched for block by block.
BLOCK_WINDOWS = 200_000


def benchmark_windows(benchmark: DataFrame, window_words: int, item: str, text: str) -> DataFrame:
    """(item_id, words) per window of each item; a shorter item is one window."""
    def windows_of(texts: Texts) -> list[pa.Array]:
        found = find_words(texts)
        signed = found.hashes.view(np.int64)
        rows = []
        for begin, end in zip(found.first[:-1], found.first[1:]):
            last = max(begin + 1, end - window_words + 1) if end > begin else begin
            rows.append([signed[i:min(i + window_words, end)].tolist() for i in range(begin, last)])
        return [pa.array(rows, pa.list_(pa.list_(pa.int64())))]

    items = benchmark.select(F.col(item).cast("string").alias("item_id"), F.col(text).alias("text"))
    listed = with_text_columns(items, "text", "windows array<array<bigint>>", windows_of)
    return listed.select("item_id", F.explode("windows").alias("words"))


def count_words(docs: DataFrame, text: str, wanted: np.ndarray) -> dict[int, int]:
    """How often each of the ``wanted`` word hashes (sorted) occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def count(batches):
        from worklens.llm.words import text_runs

        known = shared.value
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            for texts in text_runs(batch.column(0)):
                hashes = find_words(texts).hashes
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                total += np.bincount(at[known[at] == hashes], minlength=len(known))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["at", "n"])

    counts = docs.select(text).mapInArrow(count, "at bigint, n bigint").groupBy("at").sum("n")
    return {int(wanted[at]): n for at, n in counts.collect()}


class Block:
    """Up to ``BLOCK_WINDOWS`` windows, looked up by their rarest word."""

    def __init__(self, items: list[str | None], words: list[list[int]], seen: dict[int, int]):
        self.items = items
        self.length = np.array([len(w) for w in words])
        self.words = np.zeros((len(words), self.length.max(initial=1)), np.uint64)
        rarest = np.zeros(len(words), np.int64)
        for i, window in enumerate(words):
            hashes = np.array(window, np.int64).view(np.uint64)
            self.words[i, :len(window)] = hashes
            rarest[i] = min(range(len(window)), key=lambda k: seen.get(int(hashes[k]), 0))
        key = self.words[np.arange(len(words)), rarest]
        order = np.argsort(key, kind="stable")
        self.place, self.window = rarest[order], order
        self.key, self.begin = np.unique(key[order], return_index=True)
        self.end = np.append(self.begin[1:], len(order))

    def matches(self, hashes: np.ndarray, first: np.ndarray, text: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray]:
        """First document word and window number of every occurrence."""
        at = np.minimum(np.searchsorted(self.key, hashes), len(self.key) - 1)
        found = np.flatnonzero(self.key[at] == hashes)
        starts, numbers = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for part in np.array_split(found, len(found) // 50_000 + 1):
            begin, end = self.begin[at[part]], self.end[at[part]]
            many = end - begin
            entry = np.arange(many.sum()) + np.repeat(begin - (np.cumsum(many) - many), many)
            word, window = np.repeat(part, many), self.window[entry]
            start = word - self.place[entry]
            fits = (start >= first[text[word]]) & (start + self.length[window] <= first[text[word] + 1])
            start, window = start[fits], window[fits]
            for k in range(self.words.shape[1]):
                inside = k < self.length[window]
                same = ~inside | (hashes[np.where(inside, start + k, 0)] == self.words[window, k])
                start, window = start[same], window[same]
            starts.append(start)
            numbers.append(window)
        return np.concatenate(starts), np.concatenate(numbers)


def _blocks(spark: SparkSession, docs: DataFrame, text: str, windows: DataFrame) -> list[Block]:
    blocks, rows = [], []

    def close() -> None:
        vocabulary = np.unique(np.array([w for r in rows for w in r.words], np.int64).view(np.uint64))
        seen = count_words(docs, text, vocabulary)
        blocks.append(Block([r.item_id for r in rows], [r.words for r in rows], seen))
        rows.clear()

    for row in windows.toLocalIterator():
        rows.append(row)
        if len(rows) == BLOCK_WINDOWS:
            close()
    if rows:
        close()
    return blocks


def mark_benchmark_passages(docs: DataFrame, benchmark: DataFrame, *, text: str = "text",
                            item: str = "item_id", item_text: str = "text",
                            window_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with what each row's text shares with the benchmark.

    Words are runs of ASCII letters (either case), digits and non-ASCII
    characters. Adds ``n_words``, ``n_hit`` (words inside an occurrence of a
    benchmark window), ``n_items`` (items with such a window), ``items_sha256``
    (of their ids, sorted as strings and joined by commas), ``hit_spans`` (runs
    of hit words: first, end) and ``contaminated`` (``n_hit > 0``); columns of
    these names are replaced. Rows are judged one by one, so repeated rows and
    ids do no harm. Null and empty texts have no words. Items with a null id
    count as hits, but not as items. An empty benchmark hits nothing.

    The benchmark is the set of queries: its windows pass through the driver in
    blocks of ``BLOCK_WINDOWS`` and are sent to the tasks.
    """
    spark = docs.sparkSession
    windows = benchmark_windows(benchmark, window_words, item, item_text)
    shared = [spark.sparkContext.broadcast(b) for b in _blocks(spark, docs, text, windows)]

    def judge(texts: Texts) -> list[pa.Array]:
        found = find_words(texts)
        of_word = found.text_of_word()
        edge = np.zeros(len(found.hashes) + 1, np.int64)
        items: dict[int, set[str]] = {}
        for block in (s.value for s in shared):
            start, window = block.matches(found.hashes, found.first, of_word)
            np.add.at(edge, start, 1)
            np.add.at(edge, start + block.length[window], -1)
            for row, number in set(zip(of_word[start].tolist(), window.tolist())):
                if block.items[number] is not None:
                    items.setdefault(row, set()).add(block.items[number])
        hit = np.cumsum(edge[:-1]) > 0
        before = np.concatenate([[0], np.cumsum(hit)])
        n_hit = before[found.first[1:]] - before[found.first[:-1]]
        spans = [[] for _ in n_hit]
        for row in np.flatnonzero(n_hit):
            own = np.diff(hit[found.first[row]:found.first[row + 1]].astype(np.int8), prepend=0, append=0)
            spans[row] = [{"first": a, "end": b} for a, b in
                          zip(np.flatnonzero(own > 0).tolist(), np.flatnonzero(own < 0).tolist())]
        named = [sorted(items.get(row, ())) for row in range(len(n_hit))]
        digests = [hashlib.sha256(",".join(ids).encode()).hexdigest() for ids in named]
        span = pa.struct([("first", pa.int64()), ("end", pa.int64())])
        return [pa.array(np.diff(found.first)), pa.array(n_hit), pa.array([len(i) for i in named], pa.int64()),
                pa.array(digests, pa.string()), pa.array(spans, pa.list_(span)), pa.array(n_hit > 0)]

    return with_text_columns(
        docs, text, "n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, "
        "hit_spans array<struct<first: bigint, end: bigint>>, contaminated boolean", judge)


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document of ``documents`` consists of passages of ``benchmark``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return mark_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).drop("text")
