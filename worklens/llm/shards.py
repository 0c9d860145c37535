"""Pack documents into shards of equal capacity.

Groups of equal texts stay together. Best-fit decreasing takes the groups from
large to small and puts each into the fullest shard that still has room. Groups of
one size go wherever the first of them goes until that shard is full, so the plan
needs only the number of groups of each size, however many documents there are.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from worklens.llm.store import written

SHARDS = 40
#: Bytes that a row takes besides its text.
ROW_BYTES = 16
#: Sizes are rounded up to so many significant bits, which bounds the number of sizes.
SIZE_BITS = 12
#: A group beyond a shard's share is split into pieces of about this part of a shard.
PIECE = 1 / 32


def best_fit_decreasing(sizes: list[tuple[int, int]], capacity: int) -> list[tuple[int, int, int, int]]:
    """(size, shard, from, to): which of the groups of each size go to which shard.

    ``sizes`` lists (size, number of groups). The shards' free space is kept in
    order, so the tightest one that fits is found by bisection.
    """
    free: list[tuple[int, int]] = []
    plan, opened = [], 0
    for size, count in sorted(sizes, reverse=True):
        if size > capacity:
            raise ValueError(f"a group of {size} bytes exceeds the capacity of {capacity}")
        placed = 0
        while placed < count:
            at = bisect_left(free, (size, -1))
            if at == len(free):
                room, shard = capacity, opened
                opened += 1
            else:
                room, shard = free.pop(at)
            number = min(count - placed, room // size)
            plan.append((size, shard, placed, placed + number))
            placed += number
            insort(free, (room - number * size, shard))
    return plan


def smallest_capacity(sizes: list[tuple[int, int]], shards: int) -> int:
    """The least capacity found by bisection at which the groups fit into ``shards`` shards."""
    total = sum(size * count for size, count in sizes)
    low, high = max(-(-total // shards), max(size for size, _ in sizes)), total
    while low < high:
        middle = (low + high) // 2
        if max(shard for _, shard, _, _ in best_fit_decreasing(sizes, middle)) < shards:
            high = middle
        else:
            low = middle + 1
    return low


def _rounded(size: Column) -> Column:
    unit = F.expr(f"shiftleft(1L, greatest(0, length(bin(size)) - {SIZE_BITS}))")
    return F.ceil(size / unit).cast("bigint") * unit


def numbered(df: DataFrame, by: str, order: list[str], name: str) -> DataFrame:
    """``df`` with the gapless numbers 0, 1, ... among the rows of each value of ``by``.

    Each stored part of the table numbers its own rows, after those of the parts
    before it; so no value's rows have to meet in one task.
    """
    parts = written(df.withColumn("_part", F.spark_partition_id()), "numbered")
    counts = parts.groupBy(by, "_part").agg(F.count("*").alias("_rows"))
    before = counts.withColumn("_before", F.coalesce(F.sum("_rows").over(
        Window.partitionBy(by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    place = F.row_number().over(Window.partitionBy(by, "_part").orderBy(*order))
    return (parts.join(before.drop("_rows"), [by, "_part"])
            .withColumn(name, (F.col("_before") + place - 1).cast("bigint")).drop("_part", "_before"))


def pack_into_shards(docs: DataFrame, *, shards: int | None = SHARDS, capacity: int | None = None,
                     doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(``doc_id``, size, text_crc32, shard, slot) for every row of ``docs``.

    With ``capacity`` (bytes), as few shards of that capacity as best-fit
    decreasing finds are used; otherwise the rows are spread evenly over
    ``shards``. ``size`` is the text's UTF-8 bytes plus 16, ``slot`` the row's
    gapless place in its shard. Rows with equal texts share a shard, unless they
    exceed one: then they are split into pieces. Null texts count as equal and as
    0 bytes long; their ``text_crc32`` is null. Repeated rows and ids are packed
    row by row. An empty table gives an empty result.
    """
    bytes_of = F.encode(text, "UTF-8")
    rows = written(docs.select(
        F.col(doc_id), (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("bigint").alias("size"),
        F.crc32(bytes_of).alias("text_crc32"), F.xxhash64(text).alias("same"), F.xxhash64(F.col(doc_id), F.rand(7)).alias("lot")),
        "rows")
    total = rows.agg(F.sum("size")).first()[0] or 0
    share = capacity or -(-total // shards)
    groups = rows.groupBy("same").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    split = (groups.where(F.col("size") > share)
             .select("same", F.ceil(F.col("size") / F.lit(max(1, int(share * PIECE)))).alias("pieces")))
    rows = rows.join(split, "same", "left").withColumn(
        "piece", F.coalesce(F.pmod("lot", "pieces"), F.lit(0))).drop("pieces", "lot")
    units = rows.groupBy("same", "piece").agg(F.sum("size").alias("size")).withColumn("size", _rounded(F.col("size")))
    units = numbered(units, "size", ["same", "piece"], "number")
    sizes = [(r["size"], r["n"]) for r in units.groupBy("size").agg(F.count("*").alias("n")).collect()]
    plan = best_fit_decreasing(sizes, capacity or smallest_capacity(sizes, shards)) if sizes else []
    runs = docs.sparkSession.createDataFrame(plan, "run_size bigint, shard int, first bigint, end bigint")
    placed = units.join(F.broadcast(runs), (F.col("size") == F.col("run_size")) & (F.col("number") >= F.col("first"))
                        & (F.col("number") < F.col("end"))).select("same", "piece", "shard")
    return numbered(rows.join(placed, ["same", "piece"]).drop("same", "piece"), "shard", [doc_id], "slot").select(
        doc_id, "size", "text_crc32", "shard", "slot")


def write_shards(docs: DataFrame, places: DataFrame, path: str, doc_id: str = "doc_id") -> None:
    """Write ``docs`` to one folder per shard under ``path``; ``doc_id`` has to be unique."""
    docs.join(places.select(doc_id, "shard"), doc_id).repartition("shard", F.pmod(F.xxhash64(doc_id), F.lit(16))) \
        .write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard, out of 40 of nearly equal size, that each document of ``documents`` goes to."""
    places = pack_into_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return places.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
