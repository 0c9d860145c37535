"""The parent hierarchy of work items: depth, root, subtree roll-ups and orphans.

A work item points to its parent through ``parentid``. Chains can be long,
and dirty data holds cycles (including items that are their own parent), so
nothing here walks a chain one link per Spark job or emits one row per
(item, ancestor) pair. Instead:

* **Depth and root** use pointer jumping: every unresolved item jumps to
  its ancestor's ancestor each round, so a chain of length d resolves in
  about log2(d) rounds. A round that resolves nothing proves every
  remaining item lies on, or leads into, a cycle.
* **Subtree roll-ups** use doubling: jump tables for 2^k links, each item
  adds its value to the O(log d) power-of-two segments that cover its
  ancestor path, and the segments are pushed down level by level. Items on
  a cycle are treated as roots of the trees hanging from them, and each
  of them then gets the total of its whole cycle.

Every round is a join of at most the item count and ends in a table written
under the shared checkpoint folder, which cuts lineage (a lost executor
recomputes from the last written round, not from the start) and keeps the
optimizer's size estimates from compounding across rounds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from worklens.sources.sinks import materialize


def _saved(df: DataFrame) -> DataFrame:
    return materialize(df, "hierarchy")


def _saved_counting(df: DataFrame, condition) -> tuple[DataFrame, int]:
    """Write a round and count its rows matching ``condition`` in the same job."""
    seen = Observation()
    saved = _saved(df.observe(seen, F.count_if(condition).alias("n")))
    return saved, int(seen.get["n"])


def parent_links(items: DataFrame, id_col: str = "id", parent_col: str = "parentid") -> DataFrame:
    """(id, parent) with parent set only when it names an existing item."""
    ids = items.select(F.col(id_col).alias("_pid"))
    links = items.select(F.col(id_col).alias("id"), F.col(parent_col).alias("_parent"))
    return (links.join(ids, links["_parent"] == ids["_pid"], "left")
            .select("id", F.col("_pid").alias("parent")))


def roots_and_depths(links: DataFrame) -> DataFrame:
    """(id, root, depth) by pointer jumping; NULL root and depth on or behind a cycle."""
    is_root = F.col("parent").isNull()
    unresolved = F.col("root").isNull()
    state, pending = _saved_counting(links.select(
        "id",
        F.when(is_root, F.col("id")).alias("root"),
        F.when(is_root, F.lit(0).cast(T.LongType())).alias("depth"),
        F.col("parent").alias("anc"),
        F.when(~is_root, F.lit(1).cast(T.LongType())).alias("dist")), unresolved)
    while pending > 0:
        ahead = state.select(F.col("id").alias("_a"), F.col("anc").alias("_a_anc"),
                             F.col("dist").alias("_a_dist"), F.col("root").alias("_a_root"),
                             F.col("depth").alias("_a_depth"))
        found = F.col("_a_root").isNotNull()
        moved = (state.where(F.col("root").isNull())
                 .join(ahead, F.col("anc") == F.col("_a"), "inner")
                 .select("id",
                         F.col("_a_root").alias("root"),
                         F.when(found, F.col("dist") + F.col("_a_depth")).alias("depth"),
                         F.when(~found, F.col("_a_anc")).alias("anc"),
                         F.when(~found, F.col("dist") + F.col("_a_dist")).alias("dist")))
        # Resolved items stay where they were written.
        moved, remaining = _saved_counting(moved, unresolved)
        state = state.where(F.col("root").isNotNull()).unionByName(moved)
        if remaining == pending:
            break
        pending = remaining
    return state.select("id", "root", "depth")


def depth_and_root(items: DataFrame) -> DataFrame:
    """Per item: ``root_id`` (top-level ancestor) and ``depth`` (links followed).

    Items on or leading into a cycle get NULL for both.
    """
    resolved = roots_and_depths(parent_links(items))
    return resolved.select("id", F.col("root").alias("root_id"),
                           F.col("depth").cast(T.IntegerType()).alias("depth"))


def _cycle_members(links: DataFrame, unresolved: DataFrame) -> DataFrame:
    """(id, cycle_id) for items lying on a cycle; cycle_id is the cycle's smallest id.

    Inside the unresolved set every item has a parent in the set. After
    2^K >= |set| jumps every item lands on a cycle, the jump maps each cycle
    onto itself, and the running minimum over 2^K consecutive links spans
    the whole cycle.
    """
    size = unresolved.count()
    if size == 0:
        return links.sparkSession.createDataFrame([], "id string, cycle_id string")
    rounds = max(1, (size - 1).bit_length())
    jump = _saved(unresolved.join(links, "id").select(
        "id", F.col("parent").alias("to"), F.col("id").alias("low")))
    for _ in range(rounds):
        nxt = jump.select(F.col("id").alias("_n"), F.col("to").alias("_n_to"),
                          F.col("low").alias("_n_low"))
        jump = _saved(jump.join(nxt, F.col("to") == F.col("_n"), "inner").select(
            "id", F.col("_n_to").alias("to"), F.least("low", "_n_low").alias("low")))
    on_cycle = jump.select(F.col("to").alias("id")).distinct()
    return on_cycle.join(jump.select("id", F.col("low").alias("cycle_id")), "id")


def subtree_totals(items: DataFrame, value_col: str) -> DataFrame:
    """Per item: size of its subtree and sum of ``value_col`` over it (NULL as 0).

    The subtree of p is p plus every item reachable through child links; on
    a cycle every item is counted once.
    """
    # Read three times, so what the items are derived from is worked out only once.
    items = _saved(items.select("id", "parentid", value_col))
    links = _saved(parent_links(items))
    first = roots_and_depths(links)
    unresolved = first.where(F.col("root").isNull()).select("id")
    if unresolved.isEmpty():
        cycles = items.sparkSession.createDataFrame([], "id string, cycle_id string")
        forest, depths = links, first
    else:
        cycles = _saved(_cycle_members(links, unresolved))
        forest = _saved(links.join(cycles.select("id", F.lit(True).alias("_cyc")), "id", "left")
                        .select("id", F.when(F.col("_cyc").isNull(), F.col("parent"))
                                .alias("parent")))
        depths = roots_and_depths(forest)
    max_depth = depths.agg(F.max("depth")).first()[0] or 0
    levels = (int(max_depth) + 1).bit_length()

    values = items.select(F.col("id").alias("_vid"),
                          F.coalesce(F.col(value_col).cast(T.DoubleType()), F.lit(0.0)).alias("s"))
    jumps = [_saved(forest.where(F.col("parent").isNotNull())
                    .select("id", F.col("parent").alias("to")))]
    for _ in range(1, levels):
        prev = jumps[-1]
        twice = prev.select(F.col("id").alias("_m"), F.col("to").alias("_m_to"))
        jumps.append(_saved(prev.join(twice, F.col("to") == F.col("_m"), "inner")
                            .select("id", F.col("_m_to").alias("to"))))

    # Each item covers its path to the root (depth + 1 items) with power-of-two segments.
    cursor = _saved(depths.join(values, depths["id"] == values["_vid"]).select(
        F.col("id").alias("y"), (F.col("depth") + 1).alias("r"),
        F.lit(1).cast(T.LongType()).alias("c"), "s"))
    segments = []
    for k in range(levels):
        bit = F.shiftright(F.col("r"), k).bitwiseAND(F.lit(1)) == 1
        segments.append(cursor.where(bit).select(F.lit(k).alias("k"), "y", "c", "s"))
        if k == levels - 1:
            break
        more = F.shiftright(F.col("r"), k + 1) > 0
        hop = jumps[k]
        moved = (cursor.where(bit & more).join(hop, F.col("y") == hop["id"], "inner")
                 .select(F.col("to").alias("y"), "r", "c", "s"))
        cursor = _saved(cursor.where(~bit & more).unionByName(moved))
    weights = _saved(reduce(DataFrame.unionByName, segments)
                     .groupBy("k", "y").agg(F.sum("c").alias("c"), F.sum("s").alias("s")))

    # Push every 2^k segment down into its two halves until single items remain.
    level = weights.where(F.col("k") == levels - 1).select("y", "c", "s")
    for k in range(levels - 1, 0, -1):
        hop = jumps[k - 1]
        upper = level.join(hop, level["y"] == hop["id"], "inner").select(
            F.col("to").alias("y"), "c", "s")
        own = weights.where(F.col("k") == k - 1).select("y", "c", "s")
        level = _saved(own.unionByName(level).unionByName(upper)
                       .groupBy("y").agg(F.sum("c").alias("c"), F.sum("s").alias("s")))

    tree = level.select(F.col("y").alias("id"), F.col("c").alias("subtree_items"),
                        F.col("s").alias("subtree_total"))
    per_cycle = (tree.join(cycles, "id").groupBy("cycle_id")
                 .agg(F.sum("subtree_items").alias("_ci"), F.sum("subtree_total").alias("_cs")))
    cycle_totals = cycles.join(per_cycle, "cycle_id").select(
        F.col("id").alias("_cid"), "_ci", "_cs")
    joined = tree.join(cycle_totals, tree["id"] == cycle_totals["_cid"], "left")
    return joined.select(
        "id",
        F.coalesce(F.col("_ci"), F.col("subtree_items")).alias("subtree_items"),
        F.coalesce(F.col("_cs"), F.col("subtree_total")).alias("subtree_total"))


def orphan_parents(current: DataFrame, all_ids: DataFrame | None = None) -> DataFrame:
    """Items whose parentid is set but names no stored item (compared exactly).

    ``all_ids`` defaults to the current items' ids, which are every stored id.
    """
    ids = (all_ids if all_ids is not None else current).select(F.col("id").alias("_known")).distinct()
    with_parent = current.where(F.col("parentid").isNotNull()).select("id", "parentid", "projectid")
    return with_parent.join(ids, with_parent["parentid"] == ids["_known"], "left_anti")
