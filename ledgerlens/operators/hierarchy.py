"""Walking an adjacency-list tree from its roots, by pointer jumping.

Every node starts pointing at its parent.  In each round a node whose
ancestor is already placed is placed itself (level, root, path, ancestors);
otherwise it jumps to its ancestor's ancestor, so the distance it spans
doubles.  After round ``r`` all nodes up to depth ``2**r - 1`` are placed,
so a tree of depth ``d`` takes about ``log2(d) + 2`` rounds, each a join of
the unplaced nodes with the node table.  A node whose chain reaches a
missing parent is marked unreachable; when a round places and rules out
nothing, the nodes left are in or under a cycle and are unreachable too.
A round checkpoints only the nodes it worked on; those placed earlier stay
where they were written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import ensure_checkpoint_dir

PATH_SEPARATOR = " > "
PLACED, PENDING, UNREACHABLE = "placed", "pending", "unreachable"


def walk_levels(nodes: DataFrame, with_paths: bool = False, with_ancestors: bool = False) -> DataFrame:
    """Reachable nodes with ``level`` (roots are 0) and ``root_id``; ``path`` and ``ancestors`` when asked.

    ``nodes`` has ``id``, ``name`` and ``parent_id``, with unique ids.  The
    path joins the names from the root down, a null name counting as empty
    text; ``ancestors`` lists the ids above a node, root first.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    label = F.coalesce(F.col("name"), F.lit(""))
    is_root = F.col("parent_id").isNull()
    no_text = F.lit(None).cast("array<string>")
    start = nodes.select(
        "id", "name", "parent_id",
        F.when(is_root, F.lit(PLACED)).otherwise(F.lit(PENDING)).alias("_state"),
        F.col("parent_id").alias("_up"),
        F.lit(1).alias("_span"),
        F.when(is_root, F.lit(0)).alias("level"),
        F.when(is_root, F.col("id")).alias("root_id"),
        (F.when(is_root, label) if with_paths else F.lit(None).cast("string")).alias("path"),
        (F.when(~is_root, F.array(label)) if with_paths else no_text).alias("_names"),
        (F.when(is_root, F.array().cast("array<string>")) if with_ancestors else no_text).alias("ancestors"),
        (F.when(~is_root, F.array().cast("array<string>")) if with_ancestors else no_text).alias("_ids"),
        F.lit(False).alias("_changed"),
    ).checkpoint(eager=True)
    settled, pending = [start.filter(F.col("_state") != PENDING)], start.filter(F.col("_state") == PENDING)
    left = pending.count()
    while left:
        up = reduce(DataFrame.unionByName, settled, pending).select(
            F.col("id").alias("_a"), F.col("_state").alias("_a_state"), F.col("_up").alias("_a_up"),
            F.col("_span").alias("_a_span"), F.col("level").alias("_a_level"), F.col("root_id").alias("_a_root"),
            F.col("path").alias("_a_path"), F.col("_names").alias("_a_names"),
            F.col("ancestors").alias("_a_ancestors"), F.col("_ids").alias("_a_ids"),
        )
        joined = pending.join(up, pending["_up"] == up["_a"], "left")
        placed = F.col("_a_state") == PLACED
        lost = F.col("_a").isNull() | (F.col("_a_state") == UNREACHABLE)
        jumping = ~placed & ~lost
        state = joined.select(
            "id", "name", "parent_id",
            F.when(lost, F.lit(UNREACHABLE)).when(placed, F.lit(PLACED)).otherwise(F.lit(PENDING)).alias("_state"),
            F.when(jumping, F.col("_a_up")).otherwise(F.col("_up")).alias("_up"),
            F.when(jumping, F.col("_span") + F.col("_a_span")).otherwise(F.col("_span")).alias("_span"),
            F.when(placed, F.col("_a_level") + F.col("_span")).alias("level"),
            F.when(placed, F.col("_a_root")).alias("root_id"),
            F.when(placed, F.concat(F.col("_a_path"), F.lit(PATH_SEPARATOR), F.array_join("_names", PATH_SEPARATOR)))
            .alias("path"),
            F.when(jumping, F.concat(F.col("_a_names"), F.col("_names"))).alias("_names"),
            F.when(placed, F.concat(F.col("_a_ancestors"), F.array(F.col("_a")), F.col("_ids"))).alias("ancestors"),
            F.when(jumping, F.concat(F.col("_a_ids"), F.array(F.col("_a")), F.col("_ids"))).alias("_ids"),
            (~jumping).alias("_changed"),
        ).checkpoint(eager=True)
        total, still_pending, changed = state.agg(
            F.count(F.lit(1)), F.count(F.when(F.col("_state") == PENDING, 1)), F.count(F.when(F.col("_changed"), 1))
        ).first()
        if total != left:
            raise ValueError("node ids repeat: every id must appear once")
        settled.append(state.filter(F.col("_state") != PENDING))
        pending, left = state.filter(F.col("_state") == PENDING), still_pending
        if changed == 0:
            break  # what is left is in or under a cycle
    return reduce(DataFrame.unionByName, settled).filter(F.col("_state") == PLACED).select(
        "id", "name", "parent_id", F.col("level").cast("int").alias("level"), "root_id", "path", "ancestors"
    )


def hierarchy_levels(categories: DataFrame) -> DataFrame:
    """Reachable categories with their depth, ordered by level and then name."""
    return (
        walk_levels(categories)
        .select("id", "name", "parent_id", "level")
        .orderBy(F.col("level").asc(), F.col("name").asc_nulls_last())
    )


def category_paths(categories: DataFrame) -> DataFrame:
    """Reachable categories with their root, depth and the chain of names from the root down."""
    return walk_levels(categories, with_paths=True).select("id", "root_id", "level", "path")


def subtree_sizes(categories: DataFrame) -> DataFrame:
    """Per reachable category, how many categories lie below it at any depth (0 for a leaf).

    Each node's ancestor ids are exploded and counted per ancestor; the count
    is aggregated partially per partition, so a root above everything is no
    hot key.
    """
    walked = walk_levels(categories, with_ancestors=True)
    below = walked.select(F.explode("ancestors").alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("_n"))
    return walked.select("id", "level").join(below, "id", "left").select(
        "id", "level", F.coalesce("_n", F.lit(0)).cast("bigint").alias("descendants")
    )
