"""Fingerprints and their groups against comparing all pairs.  All texts are made up."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from ledgerlens.llm import fingerprints
from ledgerlens.llm.fingerprints import Shards, close_points, fingerprint, fingerprint_groups


def clusters(n, seed):
    """Random points, half of them within a few bits of others."""
    rng = np.random.default_rng(seed)
    points = rng.integers(0, 1 << 64, n, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (n // 2, 3), dtype=np.uint64), axis=1)
    points[n // 2 :][: n // 2] = points[rng.integers(0, n // 8, n // 2)] ^ flips
    return np.unique(points)


def groups_by_pairs(points):
    a, b = np.nonzero(np.bitwise_count(points[:, None] ^ points) <= fingerprints.RADIUS)
    root = np.arange(len(points))
    while True:
        new = root.copy()
        np.minimum.at(new, a, root[b])
        if (new == root).all():
            return root
        root = new


def test_no_close_pair_is_lost_in_the_tree():
    points = clusters(4000, 1)
    want = groups_by_pairs(points)
    assert (close_points(points) == want).all()
    tree = Shards(points[::5], len(points) * 20)
    held = list(tree.of(points))
    assert len(held) > 4 and max(len(own) for _, own in held) < len(points)
    together = np.zeros((len(points),) * 2, bool)
    for _, own in held:
        together[np.ix_(own, own)] = True
    assert together[np.bitwise_count(points[:, None] ^ points) <= fingerprints.RADIUS].all()


def test_points_that_nothing_parts_are_compared():
    ball = np.array([(1 << a) | (1 << b) for a in range(64) for b in range(a + 1)], np.uint64)
    assert (close_points(np.append(ball, np.uint64(2**64 - 1))) == np.append(np.zeros(len(ball)), len(ball))).all()


def test_groups_have_the_smallest_id_reachable(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghijÉ漢", k=5)) for _ in range(500)]
    rows = []
    for i in range(120):
        text = rng.choices(words, k=rng.choice([1, 2, 3, 40, 400]))
        rows += [(3 * i + 5, " ".join(text)), (3 * i + 6, "\n ".join(text).upper()), (3 * i + 7, " ".join(text[:-1] + ["end"]))]
    rows += [(900, None), (901, ""), (2, " \t"), (903, " "), (None, rows[0][1]), (None, "alone with no id"), (8, rows[60][1]), (8, "w " * 60_000)]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"id": F.lit("x"), "print": F.lit(1)}).repartition(4)
    got = fingerprint_groups(table).collect()
    lower = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    prints = []
    for _, text in rows:
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        shingles = [" ".join(own[i : i + 3]) for i in range(max(1, len(own) - 2))] if own else []
        hashes = [xxhash.xxh64_intdigest(x.encode(), seed=42) for x in shingles]
        prints.append(sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)))
        assert fingerprint(text) == prints[-1]
    root = groups_by_pairs(np.array(prints, np.uint64))
    least = {r: min((i for (i, _), own in zip(rows, root, strict=True) if own == r and i is not None), default=None) for r in set(root)}
    key = lambda row: tuple((x is not None, x) for x in row)
    want = sorted([(i, f"{p:016x}", least[r]) for (i, _), p, r in zip(rows, prints, root, strict=True)], key=key)
    assert sorted(map(tuple, got), key=key) == want
    assert fingerprint_groups(table.limit(0)).count() == 0
