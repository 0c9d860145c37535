"""Spelling variants: rare words traced to the frequent word they are one edit away from.

Letters are reduced to a few symbols. Each word generates all reduced words within one
edit of its own reduced form. Those meet the reduced vocabulary in a join, and the pairs
found are verified on the original words. Few symbols keep the neighbourhood small: five forms
for each letter instead of 26. Forms with a letter
more are left to the other word of a pair, which generates this one's form by leaving it out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from string import ascii_uppercase
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.llm.store import written
from worklens.llm.words import mix

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
LOWER_CASE = {ord(x): x.lower() for x in ascii_uppercase}
LEAST_LETTERS, LEAST_COUNT = 5, 3
#: A word is a variant of one that occurs at least so many times as often.
TIMES = 2
SYMBOLS = 5
#: One occurrence in so many, by its checksum, loses a letter.
TYPO_EVERY = 97
#: Different words whose counts a task holds at once.
MOST_COUNTS = 500_000
#: Letters whose edits are generated at once.
CHUNK = 100_000

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_FACTOR, -1, 1 << 64))
_VALUES = mix(np.arange(1, SYMBOLS + 1, dtype=np.uint64))


def with_typo(word: str, check: int) -> str:
    """``word``, or the word without one letter where ``TYPO_EVERY`` divides ``check``."""
    if check % TYPO_EVERY:
        return word
    at = check % len(word)
    return word[:at] + word[at + 1:]


def word_counts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(word, n) of all words with enough letters and occurrences, with typos strewn in.

    A word gets its typo by the checksum of ``<document>:<word>``. Each task adds up the counts of
    many documents before they are shuffled.
    """
    def run(batches):
        counts: Counter[str] = Counter()

        def added_up():
            batch = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                               names=["word", "n"])
            counts.clear()
            return batch

        for batch in batches:
            for doc, body in zip(*(column.to_pylist() for column in batch.columns)):
                document = crc32(f"{'' if doc is None else doc}:".encode())
                for run, n in Counter(LETTERS.findall(body or "")).items():
                    word = run if run.islower() else run.translate(LOWER_CASE)
                    word = with_typo(word, crc32(word.encode(), document))
                    if len(word) >= LEAST_LETTERS:
                        counts[word] += n
                if len(counts) > MOST_COUNTS:
                    yield added_up()
        yield added_up()

    return (docs.select(F.col(doc_id), F.col(text)).mapInArrow(run, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT))


class Reduced:
    """The reduced forms of words that are not empty, as polynomials of their symbols, modulo 2 ** 64."""

    def __init__(self, words: list[str]):
        length = np.array([len(w) for w in words], np.int64)
        self.first = np.concatenate([[0], np.cumsum(length)])
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        self.symbol = letters % SYMBOLS
        bits = np.uint64(1) << (letters % 64).astype(np.uint64)
        self.letters = np.bitwise_or.reduceat(bits, self.first[:-1]) if len(words) else np.zeros(0, np.uint64)
        self.owner = np.repeat(np.arange(len(words)), length)
        self.place = np.arange(len(letters)) - self.first[self.owner]
        power = np.full(length.max(initial=0) + 1, _FACTOR, np.uint64)
        power[0] = 1
        self.power = np.cumprod(power, dtype=np.uint64)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[self.symbol] * self.power[self.place], dtype=np.uint64)])
        self.before = total[:-1] - total[self.first[self.owner]]
        self.form = total[self.first[1:]] - total[self.first[:-1]]

    def neighbours(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(word, form) for each form within one edit of a word's own that isn't longer, once per word, in several pieces."""
        yield np.arange(len(self.form)), self.form
        size = np.diff(self.first)
        for begin in range(0, len(self.symbol), CHUNK):
            at = slice(begin, begin + CHUNK)
            owner, symbol, power, before = self.owner[at], self.symbol[at], self.power[self.place[at]], self.before[at]
            whole, own = self.form[owner], _VALUES[symbol] * power
            # Of a run of equal symbols only the last is dropped, as the forms would repeat.
            after = np.append(self.symbol[1:], SYMBOLS)[at]
            last = (after != symbol) | (self.place[at] == size[owner] - 1)
            yield owner[last], (before + (whole - before - own) * _INVERSE)[last]
            for number, value in enumerate(_VALUES):
                other = symbol != number
                yield owner[other], (whole - own + value * power)[other]


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one letter put in, left out or replaced turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    if len(a) == len(b):
        return a != b and a[same + 1:] == b[same + 1:]
    return len(b) == len(a) + 1 and a[same:] == b[same + 1:]


def _generate(words: DataFrame, near: bool) -> DataFrame:
    """(form, id, letters): each word with its reduced form, or with all forms ``near`` it, and the set of its letters as bits."""
    def run(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy()
            reduced = Reduced(batch.column(1).to_pylist())
            own = np.arange(len(batch)), reduced.form
            for owner, form in reduced.neighbours() if near else [own]:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(form.view(np.int64)), pa.array(ids[owner]), pa.array(reduced.letters[owner].view(np.int64))],
                    names=["form", "id", "letters"])

    # A small table of words makes a large one of forms, so it is dealt to as many tasks as a shuffle has.
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return words.select("id", "word").repartition(tasks, "id").mapInArrow(run, "form bigint, id bigint, letters bigint")


def near_words(words: DataFrame) -> DataFrame:
    """(word, other, other_n) for all of ``words`` (id, word, n) that differ by one letter put in, left out or replaced."""
    verified = F.pandas_udf(lambda a, b: pd.Series([one_edit_apart(x, y) for x, y in zip(a, b)], dtype=bool), "boolean")
    near = _generate(words, True)
    vocabulary = _generate(words, False).select("form", F.col("id").alias("other_id"), F.col("letters").alias("other_letters"))
    changed = F.bit_count(F.col("letters").bitwiseXOR(F.col("other_letters")))
    pairs = near.join(vocabulary, (near["form"] == vocabulary["form"]) & (changed <= 2) & (F.col("id") != F.col("other_id")))
    others = words.select(F.col("id").alias("other_id"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    named = words.select("id", "word", "n")
    found = written(pairs.select("id", "other_id").join(named, "id").join(others, "other_id").where(verified("word", "other")), "near")
    shorter = found.where(F.length("other") < F.length("word")).select(
        F.col("other").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    return found.select("word", "other", "other_n").unionByName(shorter)


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the last word that the steps (word, form) lead to.

    Each round doubles the number of steps taken. Counts double with each step, so
    the rounds grow with the logarithm of a logarithm of the number of words.
    """
    found = forms.select("word", F.col("form").alias("root"))
    while True:
        after = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = written(found.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                F.col("next").isNotNull().alias("moved")), "roots")
        found = step.drop("moved")
        if step.where("moved").isEmpty():
            return found


def group_spellings(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of ``docs``.

    Words are runs of letters, in lower case for A to Z, of five letters or more that occur
    three times or more. To have variants of a known origin, one occurrence in 97 loses a
    letter (:func:`with_typo`). ``n_near`` counts the words one edit away. ``form`` is the one
    among them that occurs most often (of equal ones the smallest), if it is at least
    twice as frequent, and ``form_n`` its count; else both are null. ``root`` is where the
    forms lead to in the end, or the word itself. Null and empty texts have no words, a null id
    counts as an empty one, and repeated rows count each time. Texts and words may have any
    length; a table without words gives an empty result.
    """
    words = written(word_counts(docs, doc_id, text).withColumn("id", F.monotonically_increasing_id()), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("minus_n"), F.col("other").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    form_n = -F.col("best.minus_n")
    often = form_n >= TIMES * F.col("n")
    named = written(words.join(near, "word", "left").select(
        "word", F.when(often, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(often, form_n).alias("form_n")), "forms")
    roots = _roots(named.where("form is not null"))
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The words of ``documents``, each with the spelling that it is a variant of."""
    return group_spellings(spark.read.parquet(f"{sf_dir}/documents.parquet"))
