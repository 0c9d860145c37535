"""Hierarchy depth and subtree roll-ups against a brute-force walk of the links."""

from conftest import assert_same_rows
from worklens.operators import hierarchy as H
from worklens.plans import state as S


def brute_force(items):
    ids = {i for i, _, _ in items}
    parent = {i: (p if p in ids else None) for i, p, _ in items}
    value = {i: (v or 0.0) for i, _, v in items}
    depth = {}
    for i in ids:
        chain, x, ok = [i], i, True
        while parent[x] is not None:
            x = parent[x]
            if x in chain:
                ok = False
                break
            chain.append(x)
        depth[i] = (chain[-1], len(chain) - 1) if ok else (None, None)
    children = {}
    for i in ids:
        if parent[i] is not None:
            children.setdefault(parent[i], []).append(i)
    subtree = {}
    for i in ids:
        seen, stack = {i}, [i]
        while stack:
            for c in children.get(stack.pop(), []):
                if c not in seen:
                    seen.add(c)
                    stack.append(c)
        subtree[i] = (len(seen), sum(value[v] for v in seen))
    return depth, subtree


def check(df):
    items = [(r.id, r.parentid, r.logged_time) for r in
             df.select("id", "parentid", "logged_time").collect()]
    depth, subtree = brute_force(items)
    assert_same_rows(H.depth_and_root(df).collect(), [(i, r, d) for i, (r, d) in depth.items()])
    assert_same_rows(H.subtree_totals(df, "logged_time").collect(),
                     [(i, c, s) for i, (c, s) in subtree.items()])


def test_made_up_hierarchy(spark):
    # Made-up hierarchy: a 40-link chain, a 3-cycle with a tree hanging off it, a
    # self-parent, a dangling parent id and a branch joining the chain midway.
    rows = [(f"c{i}", f"c{i - 1}" if i else None, 1.0) for i in range(41)]
    rows += [("a", "b", 2.0), ("b", "c", None), ("c", "a", 3.0), ("d", "a", 1.5), ("e", "d", 1.0),
             ("f", "f", 4.0), ("g", "f", 1.0), ("h", "missing", 0.5), ("i", "h", 0.25),
             ("j", None, None), ("k", "c20", 1.0)]
    check(spark.createDataFrame(rows, "id string, parentid string, logged_time double"))


def test_only_roots(spark):
    check(spark.createDataFrame([("x", None, 1.0), ("y", "nobody", 2.0)],
                                "id string, parentid string, logged_time double"))


def test_current_items(spark, tables_dir):
    check(S.current_frame(spark, tables_dir))


def test_odd_current_items(spark, odd_dir):
    check(S.current_frame(spark, odd_dir))


def test_totals_derive_the_items_once(spark):
    # Made-up items; the accumulator counts how often their rows are worked out.
    derived = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            derived.add(batch.num_rows)
            yield batch

    items = spark.createDataFrame([("a", None, 1.0), ("b", "a", 2.0), ("c", "b", 4.0)], "id string, parentid string, logged_time double")
    totals = H.subtree_totals(items.mapInArrow(count, items.schema), "logged_time")
    assert sorted(map(tuple, totals.collect())) == [("a", 3, 7.0), ("b", 2, 6.0), ("c", 1, 4.0)]
    assert derived.value == 3
