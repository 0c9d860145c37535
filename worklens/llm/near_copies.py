"""Groups of documents that are near copies of each other.

A document is the weighted set of its runs of five words. DartMinHash signs such
sets: darts fall at random, but the same for every document, into the region of
each element, and a document's signature keeps the earliest dart of each
coordinate among those that hit it. Two signatures agree in a coordinate with the
probability of the sets' weighted Jaccard similarity. Documents that agree in a
whole band of coordinates are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.llm.components import connected_classes
from worklens.llm.similar_sets import SET_SCHEMA, rows_among, set_columns, shared_buckets, similar_links
from worklens.llm.store import written
from worklens.llm.words import Texts, Words, find_words, mix, text_hashes, windows, with_text_columns

SHINGLE_WORDS = 5
#: Two documents are linked from this similarity on, in percent.
SIMILAR_PERCENT = 80
#: A pair at a similarity of 0.8 shares at least one band with a probability of 0.9999.
BANDS, BAND_SIZE = 25, 5
#: Copies of a table row that many equal documents look up.
COPIES = 16


def weighted_shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Elements of each text's weighted shingle set, and where each text's elements begin.

    A shingle that stands n times in a text gives n elements of weight 1, so the
    plain Jaccard similarity of elements is the weighted one of shingles. A text
    of fewer than five words, but not none, is one shingle.
    """
    texts = len(words.first) - 1
    at, hashes = windows(words, SHINGLE_WORDS)
    of_text = words.text_of_word()[at]
    count = np.diff(words.first)
    short = np.flatnonzero((count > 0) & (count < SHINGLE_WORDS))
    if len(short):
        of_text = np.concatenate([of_text, short])
        hashes = np.concatenate([hashes, text_hashes(words, 1)[short]])
    order = np.lexsort((hashes, of_text))
    of_text, hashes = of_text[order], hashes[order]
    begins = np.ones(len(hashes), bool)
    begins[1:] = (hashes[1:] != hashes[:-1]) | (of_text[1:] != of_text[:-1])
    place = np.arange(len(hashes))
    repeat = place - np.maximum.accumulate(np.where(begins, place, 0))
    again = repeat > 0
    hashes[again] = mix(hashes[again] + repeat[again].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return hashes, np.searchsorted(of_text, np.arange(texts + 1))


def _throw(elements: np.ndarray, of_text: np.ndarray, reach: np.ndarray, k: int
           ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All darts earlier than ``reach`` of their text: (text * k + coordinate, time, dart)."""
    cells, times, darts = [], [], []
    time, thrown = np.zeros(len(elements)), 0
    while len(elements):
        # Few elements left: throw several darts at each of them at once.
        steps = int(np.clip(200_000 // len(elements), 1, 256))
        number = np.arange(thrown + 1, thrown + steps + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)
        dart = mix(elements[:, None] + number)
        wait = -np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53)
        when = time[:, None] + np.cumsum(wait, axis=1)
        early = when <= reach[of_text][:, None]
        dart = mix(dart)
        row, step = np.nonzero(early)
        cells.append(of_text[row] * k + (dart[row, step] % np.uint64(k)).astype(np.int64))
        times.append(when[row, step])
        darts.append(dart[row, step])
        more = early[:, -1]
        elements, of_text, time = elements[more], of_text[more], when[more, -1]
        thrown += steps
    return (np.concatenate(cells or [np.zeros(0, np.int64)]), np.concatenate(times or [np.zeros(0)]),
            np.concatenate(darts or [np.zeros(0, np.uint64)]))


def dart_signatures(elements: np.ndarray, first: np.ndarray, k: int) -> np.ndarray:
    """The earliest dart of each of ``k`` coordinates per text; rows of texts without elements are 0."""
    weight = np.diff(first)
    of_text = np.repeat(np.arange(len(weight)), weight)
    signature = np.zeros((len(weight), k), np.uint64)
    reach = k * (np.log(k) + 4) / np.maximum(weight, 1)
    left = np.flatnonzero(weight)
    while len(left):
        own = np.isin(of_text, left) if len(left) < len(weight) else np.ones(len(of_text), bool)
        cell, time, dart = _throw(elements[own], of_text[own], reach, k)
        order = np.lexsort((time, cell))
        cell, at = np.unique(cell[order], return_index=True)
        signature.reshape(-1)[cell] = dart[order][at]
        full = np.bincount(cell // k, minlength=len(weight))
        left = left[full[left] < k]  # a coordinate without a dart: look further
        reach[left] *= 2
    return signature


def _sign(texts: Texts) -> list[pa.Array]:
    words = find_words(texts)
    elements, first = weighted_shingles(words)
    signature = dart_signatures(elements, first, BANDS * BAND_SIZE)
    bands = np.zeros((len(signature), BANDS), np.uint64)
    for i in range(BAND_SIZE):
        bands = mix(bands + signature[:, i::BAND_SIZE])
    bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
    some = np.diff(words.first) > 0
    lists = pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(some * BANDS)]), pa.int32()),
        pa.array(bands[some].reshape(-1).view(np.int64)))
    return [*[pa.array(text_hashes(words, seed).view(np.int64)) for seed in (2, 3)], lists]


def _sets(texts: Texts) -> list[pa.Array]:
    elements, first = weighted_shingles(find_words(texts))
    of_text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    return set_columns(elements[np.lexsort((elements, of_text))], first)


def group_near_copies(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(``doc_id``, ``group_id``) for every row of ``docs``.

    Documents whose five-word shingles have a weighted Jaccard similarity of 0.8
    or more are linked; linked documents share ``group_id``, the smallest id of
    the group, whose document stands for all. Words are compared in lower case, without
    punctuation. Null texts and texts without words form groups of their own.
    ``doc_id`` holds integers; rows that share an id are one document. Rows
    without an id are returned with null ``group_id`` and are compared with none.
    Texts may have any length; an empty table gives an empty result.
    """
    rows = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text"))
    signed = written(with_text_columns(rows, "text", "h1 bigint, h2 bigint, bands array<bigint>", _sign).drop("text"), "signatures")
    known = signed.where("id is not null and size(bands) > 0")
    # One document stands for all with the same words. Only those of several ids need to look it up.
    equal = known.groupBy("h1", "h2").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where("first_id < last_id")
    copy = F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))).alias("copy")
    named = known.withColumn("copy", F.pmod(F.hash("id"), F.lit(COPIES))).join(
        equal.select("h1", "h2", "first_id", copy), ["h1", "h2", "copy"], "left")
    ties = named.where("id != first_id").select(F.col("first_id").alias("a"), F.col("id").alias("b"))
    bands = named.where("first_id is null or id = first_id").select("id", F.explode("bands").alias("bucket"))
    members = written(shared_buckets(bands), "members")
    chosen = rows_among(rows, members.select("id").distinct()).dropDuplicates(["id", "text"])
    sets = written(with_text_columns(chosen, "text", SET_SCHEMA, _sets).drop("text").where("size > 0"), "sets")
    classes = connected_classes(similar_links(members, sets, SIMILAR_PERCENT).unionByName(ties))
    return signed.select("id").join(classes, "id", "left").select(
        F.col("id").alias(doc_id), F.coalesce("class", "id").alias("group_id"))


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that each document of ``documents`` belongs to."""
    return group_near_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"))
