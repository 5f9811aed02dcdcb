"""The level-by-level tree walk against a plain-Python walk, including deep chains and cycles."""

from __future__ import annotations

from ledgerlens.operators.hierarchy import category_paths, hierarchy_levels, subtree_sizes
from ledgerlens.sources.tables import LEDGER_SCHEMAS


def _python_walk(rows):
    by_parent = {}
    for node_id, name, parent in rows:
        by_parent.setdefault(parent, []).append((node_id, name))
    out = {}
    frontier = [(i, n, None, 0, i, n or "") for i, n, p in rows if p is None]
    while frontier:
        nxt = []
        for node_id, name, parent, level, root, path in frontier:
            out[node_id] = (name, parent, level, root, path)
            for child, cname in by_parent.get(node_id, []):
                nxt.append((child, cname, node_id, level + 1, root, path + " > " + (cname or "")))
        frontier = nxt
    return out


def test_walk_matches_python_on_odd_tree(spark):
    rows = [("r1", "Root", None), ("r2", None, None)]
    rows += [(f"c{i}", f"n{i}", "r1" if i == 0 else f"c{i-1}") for i in range(130)]  # deeper than 100 levels
    rows += [("x1", "X", "x3"), ("x2", "Y", "x1"), ("x3", "Z", "x2"), ("x4", "tail", "x1")]  # a cycle
    rows += [("m1", "orphan", "missing"), ("m2", "orphan child", "m1"), ("k1", None, "r2"), ("k2", "k", "r2")]
    df = spark.createDataFrame(rows, LEDGER_SCHEMAS["categories"])
    expected = _python_walk(rows)
    levels = hierarchy_levels(df).collect()
    assert {r["id"]: (r["name"], r["parent_id"], r["level"]) for r in levels} == {
        k: v[:3] for k, v in expected.items()
    }
    assert [r["level"] for r in levels] == sorted(r["level"] for r in levels)
    paths = {r["id"]: (r["level"], r["root_id"], r["path"]) for r in category_paths(df).collect()}
    assert paths == {k: (v[2], v[3], v[4]) for k, v in expected.items()}
    assert paths["c129"][0] == 130

    sizes = {r["id"]: r["descendants"] for r in subtree_sizes(df).collect()}
    below = {k: 0 for k in expected}
    for k, v in expected.items():
        parent = v[1]
        while parent is not None:
            below[parent] += 1
            parent = expected[parent][1]
    assert sizes == below and sizes["r1"] == 130
