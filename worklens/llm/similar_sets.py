"""Classes of similar sets, found without comparing all pairs of a group.

Sets are given by buckets such that any two similar ones share a bucket. What is
compared inside a bucket follows the number of its sets, not the square of it.
"""

from __future__ import annotations

from functools import reduce
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worklens.llm.components import connected_classes
from worklens.llm.store import written

#: Hashed bitmap of a set, in eight 64-bit numbers.
BITMAP = [f"bits{i}" for i in range(8)]
SET_SCHEMA = "size int, elements binary, " + ", ".join(f"{b} bigint" for b in BITMAP)
#: Comparisons with one and the same set that go into one task.
COMPARISONS_PER_COPY = 500
#: So many of a set's buckets tell whether two sets met in an earlier one.
EARLY_BUCKETS = 16
#: Marks that tell which ids are asked for, by their hash; a power of two.
MARKS = 1 << 24
#: Sets whose sizes differ by no more than this factor fall into the same or the next size step.
SIZE_STEP = 1.02


def set_columns(elements: np.ndarray, first: np.ndarray) -> list[pa.Array]:
    """Columns of ``SET_SCHEMA`` for distinct, sorted ``elements``; set i begins at ``first[i]``."""
    size = np.diff(first)
    bits = np.zeros((len(size), 64 * len(BITMAP)), bool)
    bits[np.repeat(np.arange(len(size)), size), (elements >> np.uint64(55)).astype(np.int64)] = True
    packed = np.packbits(bits, axis=1).view(np.int64)
    return [pa.array(size.astype(np.int32)),
            pa.array([elements[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary()),
            *[pa.array(np.ascontiguousarray(packed[:, i])) for i in range(len(BITMAP))]]


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the distinct ``pairs`` (a, b) whose Jaccard similarity is ``percent`` or more.

    Many sets may be compared with the same ``a``. It is copied once for every
    ``COMPARISONS_PER_COPY`` of them, and each copy serves its share.
    """
    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        def alike(a: bytes, b: bytes) -> bool:
            x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
                return False
            both = len(np.intersect1d(x, y, assume_unique=True))
            return 100 * both >= percent * (len(x) + len(y) - both)
        return pd.Series([alike(a, b) for a, b in zip(left, right)], dtype=bool)

    copies = pairs.groupBy("a").agg(F.ceil(F.count("*") / COMPARISONS_PER_COPY).cast("int").alias("copies"))
    left = (sets.join(copies, F.col("id") == F.col("a"))
            .select("a", F.col("elements").alias("a_set"), F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy")))
    dealt = pairs.join(copies, "a").select("a", "b", F.pmod(F.hash("b"), "copies").alias("copy"))
    dealt = dealt.join(sets, F.col("b") == F.col("id")).select("a", "b", "copy", F.col("elements").alias("b_set"))
    return dealt.join(left, ["a", "copy"]).where(similar("a_set", "b_set")).select("a", "b")


def shared_buckets(buckets: DataFrame) -> DataFrame:
    """The distinct rows of ``buckets`` (id, bucket) whose bucket holds several ids.

    Most buckets hold one id, and all of them together take more room than the texts.
    So they are dealt once, for finding those of several ids and for picking their rows.
    """
    dealt = buckets.select("id", "bucket").repartition("bucket")
    several = dealt.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    return dealt.join(several.select("bucket").hint("merge"), "bucket").distinct()


def _perhaps_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose ``id`` is among ``ids``, and few others; no row is exchanged for it."""
    place = F.pmod(F.xxhash64("id"), F.lit(MARKS))
    # Marks are kept in numbers of 64 bits, so at most MARKS / 64 rows are broadcast, whatever the number of ids.
    marks = (ids.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("_number"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("_marks")))
    marked = F.getbit("_marks", place.bitwiseAND(F.lit(63)).cast("int")) == 1
    # Spark would move a semi join that follows below an inner join, but not below another semi join.
    return rows.join(F.broadcast(marks), (F.shiftright(place, 6) == F.col("_number")) & marked, "left_semi")


def rows_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose ``id`` is among ``ids``.

    Rows hold whole texts, and most are not asked for, so these are left out before the others are exchanged.
    """
    return _perhaps_among(rows, ids).join(ids, "id", "left_semi")


def _shared_elements(sets: DataFrame) -> DataFrame:
    """(id, name, shared): how many elements of each set some other set has too."""
    def run(batches):
        for batch in batches:
            for begin in range(0, len(batch), 256):
                ids, names, elements = batch.slice(begin, 256).columns
                found = [np.frombuffer(x, np.int64) for x in elements.to_pylist()]
                size = [len(x) for x in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids.to_numpy(), size)), pa.array(np.repeat(names.to_numpy(), size)),
                     pa.array(np.concatenate(found))], names=["id", "name", "element"])

    alone = (sets.select("id", "name", "elements").mapInArrow(run, "id bigint, name bigint, element bigint")
             .groupBy("element").agg(F.count("*").alias("n"), F.min("id").alias("id"), F.min("name").alias("name")).where("n = 1")
             .groupBy("id", "name").agg(F.count("*").alias("alone")))
    return sets.select("id", "name", "size").join(alone, ["id", "name"], "left").select(
        "id", "name", (F.col("size") - F.coalesce("alone", F.lit(0))).cast("int").alias("shared"))


def _missing(a: str, b: str) -> Column:
    """At least so many elements of set ``a`` are not in set ``b``, by their bitmaps."""
    return reduce(Column.__add__, [F.bit_count(F.col(a + x).bitwiseAND(F.bitwise_not(F.col(b + x)))) for x in BITMAP])


def _left_over_pairs(members: DataFrame, classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different classes in one bucket that may be similar.

    A set can only be similar to sets of certain sizes. Elements that no other set
    has narrow that range, mostly to nothing: a copy with many changes of its own
    is similar to no other copy. Sets meet by bucket and size step. Where one class
    prevails in such a cell, its sets meet only those of other classes. Bitmaps
    then bound the overlap from above.
    """
    several = members.join(classes, "id", "left").withColumn("class", F.coalesce("class", "id"))
    mixed = several.groupBy("bucket").agg(F.min("class").alias("least"), F.max("class").alias("most")).where("least < most")
    several = written(several.join(mixed.select("bucket"), "bucket"), "several")
    # Named before the join, so that the elements are only exchanged where they are looked at.
    own = sets.withColumn("name", F.xxhash64("elements")).join(several.select("id").distinct(), "id")
    known = own.join(_shared_elements(own), ["id", "name"]).where(100 * F.col("shared") >= percent * F.col("size"))
    # No similar set is larger than this.
    largest = F.floor(F.col("shared") * (100 + percent) / percent + 1e-9) - F.col("size")
    early = several.groupBy("id").agg(F.slice(F.array_sort(F.collect_set("bucket")), 1, EARLY_BUCKETS).alias("early"))
    known = written(known.join(early, "id").select("id", "size", "shared", largest.alias("largest"), "early", *BITMAP), "known")
    several = several.select("id", "bucket", "class").join(known, "id")

    def step(size: Column) -> Column:
        return F.floor(F.log(size) / log(SIZE_STEP)).cast("int")

    smaller = several.where("largest >= size").withColumn("step", step(F.col("size")))
    least, most = F.ceil(F.col("size") * percent / 100 - 1e-9), F.least("size", "largest")
    larger = (several.where(least <= most)
              .withColumn("step", F.explode(F.sequence(step(least), step(most)))))
    cell = ["bucket", "step"]
    counts = (smaller.select(*cell, "class").unionByName(larger.select(*cell, "class"))
              .groupBy(*cell, "class").agg(F.count("*").alias("n")))
    main = (counts.groupBy(*cell).agg(F.max(F.struct("n", "class")).alias("main"), F.count("*").alias("classes"))
            .where("classes > 1").select(*cell, F.col("main.class").alias("main")))
    other = F.col("class") != F.col("main")
    smaller = smaller.join(main, cell).withColumn("side", other.cast("int"))
    larger = (larger.join(main, cell)
              .withColumn("side", F.explode(F.when(other, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(1))))))
    key = [*cell, "side"]
    a = larger.select(*key, *[F.col(c).alias(f"a_{c}") for c in ("id", "class", "size", "shared", "early", *BITMAP)])
    b = smaller.select(*key, *[F.col(c).alias(f"b_{c}") for c in ("id", "class", "size", "shared", "early", *BITMAP)])
    overlap = F.least("a_shared", "b_shared", F.col("a_size") - _missing("a_", "b_"), F.col("b_size") - _missing("b_", "a_"))
    possible = 100 * overlap >= percent * (F.col("a_size") + F.col("b_size") - overlap)
    in_order = (F.col("a_size") > F.col("b_size")) | ((F.col("a_size") == F.col("b_size")) & (F.col("a_id") > F.col("b_id")))
    # Pairs that share several buckets count in the first of them.
    met = F.coalesce(F.array_min(F.array_intersect("a_early", "b_early")), a["bucket"]) < a["bucket"]
    same = reduce(Column.__and__, [a[k] == b[k] for k in key])
    return (a.join(b, same & (F.col("a_class") != F.col("b_class")) & in_order & possible & ~met)
            .select(F.col("a_id").alias("a"), F.col("b_id").alias("b")).distinct())


def similar_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect the same sets as all links of ``percent`` similarity do.

    ``members`` holds (bucket, id), each once, for buckets of several sets; ``sets``
    holds ``id`` and the columns of ``SET_SCHEMA``. An id with several sets is tied to all
    that one of them is similar to. Each bucket's
    sets are first compared with one of them: the one that shares buckets with most
    others, as the original of many copies does. That joins nearly all into one
    class. Then sets of different classes are compared, as far as they can be
    similar. So every link between classes is found, and connected classes are exact.
    """
    size = members.groupBy("bucket").agg(F.count("*").alias("members"))
    company = members.join(size, "bucket").groupBy("id").agg(F.sum("members").alias("company"))
    center = (members.join(company, "id").groupBy("bucket")
              .agg(F.max(F.struct("company", "id")).alias("center")).select("bucket", F.col("center.id").alias("a")))
    pairs = members.join(center, "bucket").where("id != a").select("a", F.col("id").alias("b")).distinct()
    links = written(similar_pairs(written(pairs, "pairs"), sets, percent), "links")
    classes = connected_classes(links)
    pairs = written(_left_over_pairs(members, classes, sets, percent), "pairs")
    tied = classes.select(F.col("id").alias("a"), F.col("class").alias("b"))
    return tied.unionByName(similar_pairs(pairs, sets, percent))
