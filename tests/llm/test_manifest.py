"""Manifests against a tree built in plain Python."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.manifest import build_manifest, fold, leaf_digest, siblings


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves):
    """The root of some leaves, and for each the digests around its node on every level."""
    paths, nodes = [[] for _ in leaves], [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        runs = [nodes[at : at + 8] for at in range(0, len(nodes), 8)]
        for run in runs:
            for slot, (_, below) in enumerate(run):
                for i in below:
                    paths[i].append(tuple("".join(x for x, _ in part) for part in (run[:slot], run[slot + 1 :])))
        nodes = [(sha("".join(x for x, _ in run)), [i for _, below in run for i in below]) for run in runs]
    return nodes[0][0], paths


def written(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def expected(rows):
    groups = defaultdict(list)
    for key, group, text in rows:
        groups[group].append(((key is not None, key or 0), sha(written(key) + written(text)), key))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    below = {name: tree([leaf for _, leaf, _ in sorted(groups[name], key=lambda x: x[:2])]) for name in names}
    root, above = tree([below[name][0] for name in names])
    return Counter(
        (key, leaf, below[name][0], root, tuple(path + above[i]))
        for i, name in enumerate(names)
        for (_, leaf, key), path in zip(sorted(groups[name], key=lambda x: x[:2]), below[name][1], strict=True)
    )


ODD = [(5, "a", "x"), (5, "a", "x"), (5, "a", "y"), (None, "a", "x"), (None, "a", None), (-3, "a", "é"), (-40000, "a", ""), (2**40, "a", "z"), (5, None, "x"), (7, "", "q")]


@pytest.mark.parametrize("rows", [
    [(i * 37 % 70001, "ab"[i % 5 == 0], f"t{i}") for i in range(1500)] + [(3, "lone", "t")],
    ODD + [(i, f"g{i}", "t") for i in range(12)],
    [(1, "a", "only")],
])
def test_places_paths_and_roots_equal_a_plain_tree(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(5)
    table = table.withColumns({"leaf": leaf_digest(F.col("doc_id"), F.col("text")), "place": F.lit("clash"), "node": F.lit(1)})
    built = build_manifest(table, "lang", "doc_id", "leaf", ["doc_id"])
    built = built.select("*", fold(F.col("leaf"), F.col("path")).alias("folded"), fold(F.lit("0"), F.col("path")).alias("other"), siblings(F.col("path")).alias("all"))
    got = built.collect()
    assert Counter((r["doc_id"], r["leaf"], r["subroot"], r["root"], tuple(map(tuple, r["path"]))) for r in got) == expected(rows)
    assert all(r["folded"] == r["root"] != r["other"] and r["all"] == "".join(a + b for a, b in r["path"]) for r in got)


def test_an_empty_table_has_an_empty_manifest(spark):
    table = spark.createDataFrame([], "doc_id long, lang string, leaf string")
    assert build_manifest(table, "lang", "doc_id", "leaf", ["doc_id"]).count() == 0
