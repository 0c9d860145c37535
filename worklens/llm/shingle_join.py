"""Documents joined by the Jaccard similarity of their word n-grams.

A document is the set of its distinct runs of four words. Sets are laid out in
tiles: a tile holds documents of neighbouring size bands that agree in one slice
of their n-grams. Similar sets differ in so few n-grams that some slice is the
same in both, so they meet in a tile. There, hashed bitmaps bound the overlap of
two sets from above, and the sorted arrays of those left are intersected exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.llm.components import connected_classes
from worklens.llm.similar_sets import SET_SCHEMA, rows_among, set_columns, shared_buckets, similar_links
from worklens.llm.store import written
from worklens.llm.words import PRINTED_BYTES, Texts, Words, find_words, mix, odd_numbers, text_hashes, windows, with_text_columns

NGRAM_WORDS = 4
#: Two documents are linked from this Jaccard similarity on, in percent.
SIMILAR_PERCENT = 85
#: Copies of a table row that many equal documents look up.
COPIES = 16


def ngram_sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct n-grams as sorted hashes, and where each text's begin.

    A text with fewer words, but not none, has its whole sequence as one n-gram.
    """
    at, hashes = windows(words, NGRAM_WORDS)
    of_text = words.text_of_word()[at]
    count = np.diff(words.first)
    short = np.flatnonzero((count > 0) & (count < NGRAM_WORDS))
    of_text = np.concatenate([of_text, short])
    hashes = np.concatenate([hashes, text_hashes(words, 1)[short]])
    order = np.lexsort((hashes, of_text))
    of_text, hashes = of_text[order], hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (of_text[1:] != of_text[:-1])
    return hashes[new], np.searchsorted(of_text[new], np.arange(len(count) + 1))


def size_bands(percent: int) -> np.ndarray:
    """The largest size of each band; similar sets lie in the same band or in neighbouring ones."""
    ends = [1]
    while ends[-1] < 1 << 40:
        ends.append(max(ends[-1] + 1, ends[-1] * 100 // percent))
    return np.array(ends)


def tile_keys(elements: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(set, key) of every tile that a set belongs to.

    Sets up to size s that are similar differ in d = (100 - percent) / (100 + percent) * 2s
    elements at most. Their elements are cut into more than d slices by their hash,
    so some slice holds the same elements in both. A few slices more make up for empty
    ones, which have no tile. Sets with too many empty slices are cut in another way as well.
    """
    ends = size_bands(percent)
    size = np.diff(first)
    band = np.searchsorted(ends, size)
    owners, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for space in (band, band + 1):
        differ = (100 - percent) * 2 * ends[space] // (100 + percent)
        spare = 1 + differ // 40
        slices = differ + 1 + spare
        # Sets that may not differ at all are only similar to equal ones.
        cut = np.flatnonzero((size > 0) & (differ > 0))
        own, place = elements, np.repeat(np.arange(len(size)), size)
        turn = 0
        while len(cut):
            keep = np.isin(place, cut)
            own, place = own[keep], place[keep]
            if turn:
                own = mix(own + odd_numbers(1, 77 + turn))
                order = np.lexsort((own, place))
                own, place = own[order], place[order]
            part = ((own >> np.uint64(32)) * slices[place].astype(np.uint64)) >> np.uint64(32)
            begins = np.ones(len(own), bool)
            begins[1:] = (part[1:] != part[:-1]) | (place[1:] != place[:-1])
            begins = np.flatnonzero(begins)
            name = mix(part[begins] + (space[place[begins]].astype(np.uint64) << np.uint64(42)) + np.uint64(turn << 50))
            owners.append(place[begins])
            keys.append(mix(np.add.reduceat(mix(own.copy()), begins) + name))
            filled = np.bincount(place[begins], minlength=len(size))
            cut = cut[slices[cut] - filled[cut] > spare[cut]]
            turn += 1
    return np.concatenate(owners), np.concatenate(keys)


def _describe(texts: Texts) -> list[pa.Array]:
    elements, first = ngram_sets(find_words(texts, PRINTED_BYTES))
    size = np.diff(first)
    some = np.flatnonzero(size)
    names = np.zeros((2, len(size)), np.uint64)
    for i in range(2):
        names[i, some] = np.add.reduceat(mix(elements + odd_numbers(1, i + 1)), first[some]) if len(some) else 0
    owner, key = tile_keys(elements, first, SIMILAR_PERCENT)
    order = np.argsort(owner, kind="stable")
    offsets = np.searchsorted(owner[order], np.arange(len(size) + 1))
    return [pa.array(size.astype(np.int64)), *[pa.array(x.view(np.int64)) for x in names],
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(key[order].view(np.int64)))]


def _sets(texts: Texts) -> list[pa.Array]:
    return set_columns(*ngram_sets(find_words(texts, PRINTED_BYTES)))


def join_similar(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(``doc_id``, ``n_shingles``, ``component_id``) for every row of ``docs``.

    Words are what white space separates, in lower case for A to Z. Two documents
    are linked if their sets of four-word runs have a Jaccard similarity of 0.85 or
    more. ``component_id`` is the smallest id that can be reached by links.
    Null texts and texts without words have no n-grams and are linked with nothing.
    ``doc_id`` holds integers. Rows that share an id are one node: they get one
    ``component_id``, each with its own ``n_shingles``. Rows without an id are returned
    with null ``component_id`` and linked with nothing. Texts may have any length;
    an empty table gives an empty result.
    """
    rows = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text"))
    described = written(with_text_columns(rows, "text", "size bigint, h1 bigint, h2 bigint, tiles array<bigint>", _describe)
                        .drop("text"), "ngrams")
    known = described.where("id is not null and size > 0")
    # One document stands for all with the same set. Only those of several ids need to look it up.
    equal = (known.groupBy("h1", "h2").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where("first_id < last_id"))
    copy = F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))).alias("copy")
    named = known.withColumn("copy", F.pmod(F.hash("id"), F.lit(COPIES))).join(
        equal.select("h1", "h2", "first_id", copy), ["h1", "h2", "copy"], "left")
    ties = named.where("id != first_id").select(F.col("first_id").alias("a"), F.col("id").alias("b"))
    tiles = named.where("first_id is null or id = first_id").select("id", F.explode("tiles").alias("bucket"))
    members = written(shared_buckets(tiles), "members")
    chosen = rows_among(rows, members.select("id").distinct()).dropDuplicates(["id", "text"])
    sets = written(with_text_columns(chosen, "text", SET_SCHEMA, _sets).drop("text").where("size > 0"), "sets")
    classes = connected_classes(similar_links(members, sets, SIMILAR_PERCENT).unionByName(ties))
    return described.join(classes, "id", "left").select(
        F.col("id").alias(doc_id), F.col("size").alias("n_shingles"), F.coalesce("class", "id").alias("component_id"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The component of documents with much the same wording that each of ``documents`` belongs to."""
    return join_similar(spark.read.parquet(f"{sf_dir}/documents.parquet"))
