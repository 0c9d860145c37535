"""Documents joined by their word n-grams, against all pairs of a small table."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from worklens.llm.shingle_join import join_similar, size_bands, tile_keys
from worklens.llm.similar_sets import _perhaps_among, rows_among, shared_buckets

SCHEMA = "doc_id bigint, text string, size string, class string, tiles int"


def ngrams(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(found[i:i + 4]) for i in range(max(1, len(found) - 3))} if found else set()


def made_up_texts():
    """Copies with few and many changed words, around the limit of similarity."""
    lot = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)] + ["Ünder", "x,y", "A"]
    texts = []
    for length in (5, 9, 12, 40, 120, 400):
        original = lot.choices(vocabulary, k=length)
        for changes in [0, 0, 1, 1, 1, 2, 2, 3, 4, 5, 8]:
            copy = list(original)
            for _ in range(changes):
                copy[lot.randrange(len(copy))] = lot.choice(vocabulary) + "z"
            texts.append(" ".join(copy[lot.choice([0, 0, 1]):]))
    long = " ".join(lot.choices(vocabulary, k=100_000))
    return texts + [long, long + " end", None, None, "", " \n", "one", "One", "one two", " "]


def smallest_reachable(sets):
    root = {i: i for i, _ in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for k, (i, x) in enumerate(sets):
        for j, y in sets[:k]:
            if x and y and 100 * len(x & y) >= 85 * len(x | y):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: find(i) for i in root}


def test_components_equal_those_of_all_pairs(spark):
    texts = made_up_texts()
    rows = [(i, t, "a", "b", 1) for i, t in enumerate(texts)]
    rows += [rows[3], (20, texts[50], None, None, None), (None, texts[0], "", "", 0)]
    found = join_similar(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = smallest_reachable([(r[0], ngrams(r[1])) for r in rows if r[0] is not None])
    assert len(found) == len(rows)
    assert len(set(expected.values())) < len(expected) - 20
    for row in found:
        assert row.component_id == expected.get(row.doc_id)
    sizes = sorted(((r[0] is None, r[0] or 0), len(ngrams(r[1]))) for r in rows)
    assert sorted(((r.doc_id is None, r.doc_id or 0), r.n_shingles) for r in found) == sizes


def test_empty_table(spark):
    assert join_similar(spark.createDataFrame([], SCHEMA)).collect() == []


def test_similar_sets_share_a_tile():
    lot = np.random.default_rng(1)
    for size in (6, 7, 13, 60, 300, 2000):
        for _ in range(60):
            own = lot.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2)
            # As many changes as the limit of 0.85 allows, part of them replaced, part of them missing.
            replaced = int(lot.integers(0, size * 15 // 185 + 1))
            missing = int((0.15 * size - 1.85 * replaced) // 1)
            other = own[replaced + max(missing, 0):]
            other = np.concatenate([other, lot.integers(0, 1 << 63, replaced, dtype=np.uint64)])
            both = len(np.intersect1d(own, other))
            assert 100 * both >= 85 * (len(own) + len(other) - both)
            owner, key = tile_keys(np.concatenate([np.sort(own), np.sort(other)]), np.array([0, len(own), len(own) + len(other)]), 85)
            assert len(own) == len(other) == both or set(key[owner == 0]) & set(key[owner == 1])


def test_similar_sizes_lie_in_neighbouring_bands():
    ends = size_bands(85)
    for size in range(1, 3000):
        assert np.searchsorted(ends, size) + 1 >= np.searchsorted(ends, size * 100 // 85)


def test_buckets_are_dealt_once(spark):
    rows = [(1, 7), (2, 7), (2, 7), (3, 8), (3, 8), (4, 9), (5, 9), (6, 10)]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Large tables are not broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = shared_buckets(spark.createDataFrame(rows, "id bigint, bucket bigint"))
        assert sorted(map(tuple, found.select("id", "bucket").collect())) == [(1, 7), (2, 7), (4, 9), (5, 9)]
        found.collect()
        final = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert final.count("- Exchange hashpartitioning(") == 1 and "ReusedExchange" in final


def test_rows_not_asked_for_are_left_out_before_the_exchange(spark):
    rows = spark.range(-5_000, 5_000).withColumn("text", F.col("id").cast("string"))
    rows = rows.unionByName(rows.where("id = 7")).unionByName(spark.createDataFrame([(None, "x")], "id bigint, text string"))
    asked = spark.range(-4_900, 5_100, 100)
    assert 99 <= _perhaps_among(rows, asked).count() <= 105
    plan = rows_among(rows, asked.hint("merge"))._jdf.queryExecution().executedPlan().toString()
    assert plan.index("SortMergeJoin") < plan.index("Exchange") < plan.index("BroadcastHashJoin")
    asked = asked.unionByName(spark.createDataFrame([(7,)], "id bigint"))
    assert sorted(r.id for r in rows_among(rows, asked).collect()) == sorted([*range(-4_900, 5_000, 100), 7, 7])
