"""Near-duplicate documents by a chosen-path set similarity join.

A document is its set of word shingles.  In each of several independent trees
it follows a path of minwise tokens: the token of its set that a random order
puts first, then the first one of the next order, and so on.  Documents on one
path form a node.  A small node is searched exhaustively, a large one branches
by the next token; similar documents share most tokens, so they part late.  A
path goes on through the tokens of the other trees, so even among many pages
that share most of their text it ends in a small node.

In Spark, all (tree, path) rows are sorted by range, so nodes of any depth are
neighbouring rows, and a node of any size spreads over tasks.  Sketches of 60
tokens select the pairs worth a look.  Documents of a node that such pairs
connect form a group, and all pairs of a group are then confirmed on the full
shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import components
from ledgerlens.session import ensure_checkpoint_dir

TREES, DEPTH = 10, 6
#: Documents in a node that is searched exhaustively.
NODE = 128
#: Rows that are compared at once.  Only ids that repeat with other texts make a group larger.
ROWS = 1_024
#: The groups' members are broadcast up to this many (an id and up to some ten groups each).
BROADCAST_MEMBERS = 500_000

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_SEEDS = np.random.default_rng(20).integers(1, 1 << 63, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class WordHashes(dict):
    """64-bit hashes of words, kept once worked out; it starts anew when it has grown large."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


def shingle_set(text: str | None, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``size``-word shingles of a text.

    Words are parted by ASCII white space, with A-Z in lower case.  A text of
    fewer words is one shingle, a text without words has none.
    """
    words = (text or "").encode().translate(_LOWER).split()
    own = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(own))
    if not size:
        return own
    found = np.full(len(own) - size + 1, size, np.uint64)
    for i in range(size):
        found = _mixed(found + own[i : len(own) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
    return np.unique(found)


def sketch(values: np.ndarray) -> np.ndarray:
    """The minwise token of a set in each of the random orders, as 32 bits."""
    least = np.full(len(_SEEDS), np.uint64(0xFFFFFFFFFFFFFFFF))
    for start in range(0, len(values), 4096):
        part = _mixed(values[start : start + 4096])
        least = np.minimum(least, (part[:, None] * _SEEDS).min(axis=0))
    return (least >> np.uint64(32)).astype(">u4")


def _sketched(docs: DataFrame, words: int) -> DataFrame:
    """``id``, ``n_shingles``, ``key`` (of the set), ``path`` (tokens by tree) and ``brief`` (a byte of each)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                values = shingle_set(text, words, hashes)
                tokens = sketch(values)
                brief = (tokens & 255).astype(np.uint8).tobytes()
                rows.append((len(values), xxhash.xxh3_128_digest(values.tobytes()), tokens.tobytes(), brief))
            table = pd.DataFrame(rows, columns=["n_shingles", "key", "path", "brief"])
            yield pd.concat([batch[["id"]].reset_index(drop=True), table], axis=1)

    return docs.mapInPandas(run, "id long, n_shingles long, key binary, path binary, brief binary")


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest place that each of ``n`` places is linked with, in steps too."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def node_groups(tree: np.ndarray, path: np.ndarray, brief: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """(row, group) of rows that look alike within their node; a group has two rows or more.

    Rows are sorted by tree, ``path`` and ``brief``, which have a token or byte
    in each column.  All rows of a node of up to ``NODE`` are compared.  Rows
    that share every token are alike as they are: where these are more, they
    form groups of ``NODE``, each of which has its last row in common with the next.
    """
    n = len(tree)
    change = np.ones(n, bool)
    change[1:] = tree[1:] != tree[:-1]
    leaf, open_, nodes = np.zeros(n, np.int64), np.ones(n, bool), 0
    for tokens in (path, brief):
        for depth in range(tokens.shape[1]):
            if not open_.any():
                break
            change[1:] |= tokens[1:, depth] != tokens[:-1, depth]
            run = np.cumsum(change) - 1
            small = open_ & (np.bincount(run)[run] <= NODE)
            leaf[small] = nodes + run[small]
            nodes += n
            open_ &= ~small
    leaf[open_] = -1 - np.flatnonzero(open_)
    need = least * brief.shape[1]
    found = [(np.zeros(0, np.int64),) * 2]
    for step in range(1, NODE):
        a = np.flatnonzero(leaf[step:] == leaf[:-step])
        if not len(a):
            break
        alike = (brief[a] == brief[a + step]).sum(axis=1) >= need
        found.append((a[alike], a[alike] + step))
    root = _roots(n, *map(np.concatenate, zip(*found, strict=True)))
    row = np.flatnonzero(np.bincount(root, minlength=n)[root] > 1)
    same = np.flatnonzero(open_)
    first = np.flatnonzero(change)[run[same]] if len(same) else same
    block = first + (same - first) // (NODE - 1) * (NODE - 1)
    shared = (same == block) & (same != first)
    rows = np.concatenate([row, same, same[shared]])
    return rows, np.concatenate([root[row], block, block[shared] - (NODE - 1)])


def _matrix(column: pd.Series, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind).reshape(len(column), -1)


def _groups(classes: DataFrame, least: float) -> DataFrame:
    """``id`` and ``places``, the groups of all ids whose sketches look alike in some node."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for batch in batches:
            # A node may go on from one batch to the next.
            batch = pd.concat([before, batch], ignore_index=True) if before is not None else batch
            before = batch.tail(NODE - 1)
            if len(batch):
                ids = batch["id"].to_numpy()
                path, brief = _matrix(batch["path"], ">u4"), _matrix(batch["brief"], "u1")
                row, group = node_groups(batch["tree"].to_numpy(), path, brief, least)
                order = np.argsort(group, kind="stable")
                own, (_, start, size) = ids[row[order]], np.unique(group[order], return_index=True, return_counts=True)
                # Named by its members, so that a group found in several trees is one.
                name = np.add.reduceat(_mixed(_mixed(own.astype(np.uint64)) * _SEEDS[0]), start) if len(own) else own
                yield pd.DataFrame({"id": own, "place": np.repeat(name, size).astype(np.int64)})

    width = 4 * DEPTH
    rows = classes.select("id", "brief", "path", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")).select(
        "tree",
        F.expr(f"substring(path, tree * {width} + 1, {width})").alias("path"),
        # From the tree's own tokens on, and round to them.
        F.expr(f"concat(substring(brief, tree * {DEPTH} + 1), substring(brief, 1, tree * {DEPTH}))").alias("brief"),
        "id",
    )
    order = ["tree", "path", "brief", "id"]
    found = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(search, "id long, place long")
    return found.groupBy("id").agg(F.collect_set("place").alias("places"))


def set_links(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of sets with 100 * intersection >= percent * union, counted exactly."""
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(np.concatenate(sets), kind="stable")
    values, owner = np.concatenate(sets)[order], owner[order]
    column = np.cumsum(np.append(True, values[1:] != values[:-1])) - 1 if len(values) else values
    shared = np.zeros((len(sets), len(sets)))
    width = 8192
    edges = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else 0) + 1 + width, width))
    for start, end in zip(edges, edges[1:]):
        held = np.zeros((len(sets), width), np.float32)
        held[owner[start:end], column[start:end] % width] = 1
        shared += held @ held.T
    return np.nonzero(np.triu(100 * shared >= percent * (sizes[:, None] + sizes - shared), 1))


def _confirmed(docs: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between the members of each group, confirmed on full sets."""
    held = groups.checkpoint()
    if held.count() <= BROADCAST_MEMBERS:
        held = F.broadcast(held)

    def to_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingle_set(text, words, hashes) for text in batch["text"]]
            yield pd.DataFrame(
                {
                    "id": batch["id"],
                    "places": batch["places"],
                    "shingles": [x.tobytes() for x in sets],
                }
            )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, ids, sets = None, [], []

        def links() -> pd.DataFrame:
            a, b = set_links(sets, percent) if len(sets) > 1 else (np.zeros(0, int),) * 2
            root, own = _roots(len(sets), a, b), np.array(ids, np.int64)
            linked = root != np.arange(len(root))
            return pd.DataFrame({"a": own[linked], "b": own[root[linked]]})

        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.place != place or len(sets) == ROWS:
                    yield links()
                    ids, sets = (ids[:1], sets[:1]) if row.place == place else ([], [])
                    place = row.place
                ids.append(row.id)
                sets.append(np.frombuffer(row.shingles, np.uint64))
        yield links()

    sets = docs.join(held, "id").mapInPandas(to_sets, "id long, places array<long>, shingles binary")
    return (
        sets.select("id", "shingles", F.explode("places").alias("place"))
        .repartition("place")
        .sortWithinPartitions("place", "id")
        .mapInPandas(compare, "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Each document's group of near-duplicates.

    Documents are linked if their shingle sets have a Jaccard similarity of at
    least ``percent`` / 100.  Returns one row per row of ``docs``: ``id_col``,
    ``n_shingles``, ``component_id`` (the smallest id reachable over links) and
    ``kept`` (whether that is the row's own).  Texts without words, null ones
    too, are linked with nothing.  Rows that repeat an id count as linked; rows
    without an id keep a null ``component_id`` and are kept.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketched = _sketched(docs, words).checkpoint()
    # Equal sets are one class from here on, under their smallest id.
    classes = (
        sketched.where((F.col("n_shingles") > 0) & F.col("id").isNotNull())
        .groupBy("key")
        .agg(F.min(F.struct("id", "path", "brief")).alias("first"), F.count("*").alias("n"))
        .select("key", "first.*", "n")
    )
    # Of 60 bytes, pairs at the threshold share fewer than this once in some ten thousand cases.
    groups = _groups(classes, percent / 100 - 0.2)
    linked = components(_confirmed(docs, groups, words, percent))
    of_class = (
        classes.select("key", F.col("id").alias("class"))
        .join(linked.withColumnRenamed("id", "class"), "class", "left")
        .select("key", F.coalesce("component", "class").alias("component"))
    )
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id"))
    return (
        sketched.select("id", "n_shingles", "key")
        .join(of_class, "key", "left")
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            F.when(F.col("id").isNotNull(), component).alias("component_id"),
        )
        .withColumn("kept", F.col("component_id").eqNullSafe(F.col(id_col)))
    )
