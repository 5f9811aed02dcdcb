"""A Merkle manifest of a dataset: a digest for each row, each group and the whole, and each row's proof.

Within its group a row's leaf stands at the rank of its id.  Ranks need no sort
of the rows: their ids are merged into bitmaps, one for each group and range of
ids (a sparse one compresses to a few bytes when it is sent), a directory of
their counts says how many rows stand before each bitmap, and counting the bits
below an id gives the rest.

Leaves are then keyed by their place: ``FANOUT`` neighbours meet in the slots of
one array, whose digest is a node of the next level, until one node is left.
On the way back each array hands its path to the root down to its slots, so
every level is joined with one as small as itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from ledgerlens.operators.windows import INDEX, with_row_index
from ledgerlens.session import ensure_checkpoint_dir

FANOUT = 8
#: Ids of one bitmap, and bitmaps whose counts are added up in one task.
RANGE, BOOK = 1 << 15, 1 << 12
#: The range of rows without an id, which come first.
NO_ID = -(1 << 62)
ID = ["part", "range", "low"]


def digest(*values: Column) -> Column:
    """SHA-256 of the values' texts one after the other, as lower-case hex."""
    return F.sha2(F.concat(*values), 256)


def leaf_digest(*values: Column) -> Column:
    """Digest of a row's values, each with its length in bytes before it, so that different rows are written differently."""
    texts = [value.cast("string") for value in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def siblings(path: Column) -> Column:
    """All sibling digests on a path, from the leaf up and from left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along a path."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def _number_repeats(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows with ``extra``, the rows of the same id before them, and the repeated ids of each range with their further rows."""
    again = rows.groupBy(*ID).agg((F.count("*") - 1).alias("more")).where(F.col("more") > 0).checkpoint()
    held, _ = with_row_index(rows.join(again, ID, "left_semi"), [F.col(name) for name in (*ID, "leaf")])
    first = held.groupBy(*ID).agg(F.min(INDEX).alias("first"))
    numbered = held.join(first, ID).select(*rows.columns, (F.col(INDEX) - F.col("first")).alias("extra"))
    rows = rows.join(again, ID, "left_anti").select(*rows.columns, F.lit(0).alias("extra")).union(numbered)
    return rows, again.groupBy("part", "range").agg(F.collect_list(F.struct("low", "more")).alias("repeated"))


def _ranked(rows: DataFrame) -> tuple[DataFrame, int]:
    """``place`` of each row in its part, by ascending id, with the part's ``size``; and the largest size."""
    maps = rows.groupBy("part", "range").agg(F.bitmap_construct_agg("low").alias("bits"), F.count("*").alias("n")).checkpoint()
    rows, extra = rows.withColumn("extra", F.lit(0)), F.lit(0)
    book = F.floor(F.col("range") / BOOK).alias("book")
    directory = maps.select("*", book)
    if maps.where(F.col("n") > F.bitmap_count("bits")).head(1):
        rows, repeated = _number_repeats(rows.drop("extra"))
        directory = directory.join(repeated, ["part", "range"], "left")
        lower = F.filter("repeated", lambda x: x["low"] < F.col("low"))
        extra = F.coalesce(F.aggregate(lower, F.lit(0).cast("long"), lambda n, x: n + x["more"]), F.lit(0))

    def before(part: list[str], order: str) -> Column:
        frame = W.partitionBy(*part).orderBy(order).rowsBetween(W.unboundedPreceding, -1)
        return F.coalesce(F.sum("n").over(frame), F.lit(0))

    # Counts are added up within books and over books, so a large part's directory is not one task's work.
    books = maps.groupBy("part", book).agg(F.sum("n").alias("n"))
    size = F.sum("n").over(W.partitionBy("part")).alias("size")
    books = books.select("part", "book", before(["part"], "book").alias("books"), size).checkpoint()
    directory = directory.withColumn("start", before(["part", "book"], "range")).join(books, ["part", "book"]).drop("n", "book")
    byte = F.conv(F.hex(F.expr("substring(bits, shiftright(low, 3) + 1, 1)")), 16, 10).cast("int")
    below = F.bitmap_count(F.expr("substring(bits, 1, shiftright(low, 3))")) + F.bit_count(
        byte.bitwiseAND(F.expr("shiftleft(1, low % 8) - 1"))
    )
    place = F.col("start") + F.col("books") + below + extra + F.col("extra")
    ranked = rows.join(directory, ["part", "range"]).select("part", "size", place.alias("place"), F.col("leaf").alias("node"), "row")
    return ranked, books.agg(F.max("size")).first()[0] or 0


def _climb(nodes: DataFrame, most: int) -> tuple[list[DataFrame], DataFrame]:
    """The arrays of each level from the leaves up, and the last node of each part.

    ``nodes`` has ``part``, ``size`` (of the part on that level), ``place``,
    ``node`` and ``row``; ``most`` is the largest size.  A part that is down to
    one node keeps it until the others are.
    """
    levels: list[DataFrame] = []
    while most > 1 or not levels:
        held = [name for name in ("place", "node", "row") if name in nodes.columns]
        arrays = nodes.groupBy("part", "size", F.floor(F.col("place") / FANOUT).alias("place")).agg(
            F.sort_array(F.collect_list(F.struct(*held))).alias("slots")
        )
        node = F.when(F.col("size") > 1, digest(F.array_join("slots.node", ""))).otherwise(F.col("slots")[0]["node"])
        levels.append(arrays.withColumn("node", node).checkpoint())
        nodes = levels[-1].select("part", F.ceil(F.col("size") / FANOUT).alias("size"), "place", "node")
        most = -(-most // FANOUT)
    return levels, nodes


def _descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``row``, ``node`` and ``path`` of every leaf, given the ``path`` and other columns of each part's last node."""
    carried = [name for name in tops.columns if name not in ("part", "path")]
    nodes = tops.withColumn("place", F.lit(0).cast("long"))
    for arrays in reversed(levels):
        part = lambda start, count: F.array_join(F.slice("slots.node", start, count), "")
        step = F.struct(part(F.lit(1), F.col("at")).alias("before"), part(F.col("at") + 2, F.lit(FANOUT)).alias("after"))
        path = F.when(F.col("size") > 1, F.concat(F.array(step), "path")).otherwise(F.col("path"))
        met = arrays.drop("node").join(nodes, ["part", "place"]).select("part", "size", "slots", "path", *carried, F.posexplode("slots").alias("at", "slot"))
        nodes = met.select("part", "slot.*", path.alias("path"), *carried)
    return nodes


def build_manifest(rows: DataFrame, group: str, key: str, leaf: str, keep: list[str]) -> DataFrame:
    """``keep``, ``leaf``, ``subroot``, ``root`` and ``path`` of every row.

    ``group`` and ``key`` (a whole number) place the rows, ``leaf`` holds their
    digests.  Every ``FANOUT`` neighbours of a group hash to a node of the next
    level until one, the ``subroot``, is left; the groups' subroots, ordered by
    the group's text with null first, lead to ``root`` likewise.  ``path`` lists
    the digests ``before`` and ``after`` the row's own node on each level.

    Rows without a key come first in their group.  Rows that repeat a key have
    a leaf each and stand in the order of their digests.  An empty table has no
    rows and no root.  The columns in ``keep`` have types that can be ordered.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    number = F.col(key).cast("long")
    rows = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("part"),
        F.coalesce(F.shiftright(number, RANGE.bit_length() - 1), F.lit(NO_ID)).alias("range"),
        F.coalesce(number.bitwiseAND(RANGE - 1).cast("int"), F.lit(0)).alias("low"),
        F.col(leaf).alias("leaf"),
        F.struct(*keep).alias("row"),
    ).checkpoint()
    levels, subroots = _climb(*_ranked(rows))

    # The parts' last nodes are the leaves of one more tree.
    parts, n = with_row_index(subroots.select("part", "node"), [F.col("part")])
    parts = parts.select(F.lit("").alias("part"), F.lit(n).alias("size"), F.col(INDEX).alias("place"), "node", F.col("part").alias("row"))
    upper, root = _climb(parts, n)
    root = root.select("part", F.col("node").alias("root"), F.array().cast("array<struct<before:string,after:string>>").alias("path"))
    tops = _descend(upper, root).select(F.col("row").alias("part"), F.col("node").alias("subroot"), "root", "path")
    return _descend(levels, tops).select("row.*", F.col("node").alias(leaf), "subroot", "root", "path")
