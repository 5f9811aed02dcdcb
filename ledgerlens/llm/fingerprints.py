"""Near-duplicates by SimHash fingerprints and vantage-point trees.

A fingerprint has the majority of each bit over the hashes of a text's word
shingles, so texts that share most shingles differ in few bits.  To find all
fingerprints within ``RADIUS`` bits of each other, a vantage-point tree parts
them by their distance from one of them: by the triangle inequality two close
ones are at most ``RADIUS`` apart in that distance too.  Those just beyond the
boundary therefore go to both sides, and no pair is lost.

The upper levels come from a bounded sample and part all fingerprints into
shards of about ``SHARD``; each shard goes on splitting by itself.  The sample
decides only where the shards end, never which pairs are found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import components
from ledgerlens.llm.expressions import bounded_sample
from ledgerlens.session import ensure_checkpoint_dir

WORDS, SEED, BITS, RADIUS = 3, 42, 64, 3
#: Fingerprints that are compared with each other directly, and those that one task splits further.
LEAF, SHARD = 512, 1 << 15
#: Fingerprints that the upper levels are chosen from.
SAMPLE = 1 << 16
#: Shingles whose bits are counted at once, and pairs that are compared at once.
AT_ONCE, PAIRS = 1 << 14, 1 << 20

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str | None) -> int:
    """The fingerprint of a text's ``WORDS``-word shingles, repeats included; 0 without words.

    Words are parted by ASCII white space, with A-Z in lower case.  A text of
    fewer words is one shingle.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    size = min(WORDS, len(words))
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths) - 1
    starts = (ends - lengths + 1)[: len(words) - size + 1].tolist()
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), AT_ONCE):
        own = zip(starts[at : at + AT_ONCE], ends[size - 1 + at : size - 1 + at + AT_ONCE].tolist(), strict=True)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in own], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(starts)).tobytes(), "big")


def _split(points: np.ndarray) -> tuple[np.uint64, int] | None:
    """The vantage point and distance that leave the fewest comparisons on both sides, if any save some."""
    n, best = len(points), None
    least = 0.9 * n * n
    for vantage in points[[0, n // 3, 2 * n // 3]]:
        upto = np.cumsum(np.bincount(np.bitwise_count(points ^ vantage), minlength=BITS + RADIUS + 1)).astype(float)
        work = upto[RADIUS : BITS + RADIUS] ** 2 + (n - upto[:BITS]) ** 2
        if work.min() < least:
            least, best = work.min(), (vantage, int(work.argmin()))
    return best


def _sides(points: np.ndarray, vantage: np.uint64, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Which points go inside and which outside; those up to ``RADIUS`` beyond the boundary go to both."""
    away = np.bitwise_count(points ^ vantage)
    return away <= distance + RADIUS, away > distance


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest place reachable from each place, once ``a`` and ``b`` are linked too."""
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def close_points(points: np.ndarray) -> np.ndarray:
    """For each of some distinct fingerprints, the place of one that it reaches over close pairs.

    Places that reach each other get the same one.
    """
    root, open_ = np.arange(len(points)), [np.arange(len(points))]
    while open_:
        own = open_.pop()
        held = points[own]
        cut = _split(held) if len(own) > LEAF else None
        if cut:
            open_ += [own[side] for side in _sides(held, *cut)]
            continue
        # What no vantage point parts lies within a few bits of one point, which bounds its size.
        rows = max(1, PAIRS // max(1, len(own)))
        for at in range(0, len(own), rows):
            a, b = np.nonzero(np.bitwise_count(held[at : at + rows, None] ^ held[None, at:]) <= RADIUS)
            apart = a < b
            if apart.any():
                root = _merge(root, own[at + a[apart]], own[at + b[apart]])
    return root


class Shards:
    """The upper levels of a vantage-point tree; ``n`` is the number of all points the sample stands for."""

    def __init__(self, sample: np.ndarray, n: int) -> None:
        most = max(LEAF // 8, len(sample) * SHARD // max(1, n))
        self.cuts: list[tuple[np.uint64, int] | None] = []
        open_ = [sample]
        # A node's sides follow it in the order in which nodes with sides are met.
        for held in open_:
            self.cuts.append(_split(held) if len(held) > most else None)
            if self.cuts[-1]:
                open_ += [held[side] for side in _sides(held, *self.cuts[-1])]

    def of(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each shard, with the places of the points that belong in it."""
        held, at = [np.arange(len(points))], 0
        for number, cut in enumerate(self.cuts):
            own, held[number] = held[number], None
            if cut:
                held += [own[side] for side in _sides(points[own], *cut)]
            elif len(own):
                yield number, own


def _unsigned(column: pd.Series) -> np.ndarray:
    return column.to_numpy(np.int64).view(np.uint64)


def _links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct fingerprints within ``RADIUS`` bits, over others at most."""
    n = prints.count()
    tree = Shards(_unsigned(bounded_sample(prints, "print", SAMPLE).toPandas()["print"]), n)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held = batch["print"].to_numpy(np.int64)
            for shard, own in tree.of(held.view(np.uint64)):
                yield pd.DataFrame({"shard": shard, "print": held[own]})

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        held = shard["print"].to_numpy(np.int64)
        root = close_points(held.view(np.uint64))
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pd.DataFrame({"a": held[linked], "b": held[root[linked]]})

    return prints.mapInPandas(deal, "shard int, print long").groupBy("shard").applyInPandas(search, "a long, b long")


def fingerprint_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's fingerprint and group.

    Documents are linked if their fingerprints differ in ``RADIUS`` bits or
    fewer.  Returns one row per row of ``docs``: ``id_col``, ``fingerprint`` (16
    hex digits) and ``component_id``, the smallest id reachable over links.
    Null and empty texts have fingerprint 0 and are linked like others.  Rows
    that repeat an id follow their own texts; a row without an id gets the
    smallest id of its group, null if none has one.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.fromiter(map(fingerprint, batch["text"]), np.uint64, len(batch))
            yield pd.DataFrame({"id": batch["id"], "print": found.view(np.int64)})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = rows.mapInPandas(sketch, "id long, print long").checkpoint()
    # Equal fingerprints are one from here on.
    first = rows.groupBy("print").agg(F.min("id").alias("id"))
    linked = components(_links(first.select("print"))).toDF("print", "group")
    grouped = first.join(linked, "print", "left").select("print", "id", F.coalesce("group", "print").alias("group"))
    of_group = grouped.groupBy("group").agg(F.min("id").alias("component_id"))
    of_print = grouped.select("print", "group").join(of_group, "group").select("print", "component_id")
    return rows.join(of_print, "print").select(
        F.col("id").cast(docs.schema[id_col].dataType).alias(id_col),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
