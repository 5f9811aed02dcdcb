"""Window computations that stay parallel at any size.

Spark runs a window without ``PARTITION BY`` in a single task, and a window
partitioned by a skewed key (one account may hold a third of all rows) in
one task per key.  The operators here compute the same results from a global
order that is cut into blocks of similar size instead:

1. ``repartitionByRange`` sorts the rows into contiguous ranges and the
   result is checkpointed, so block contents and the order inside each
   block are fixed once.  A per-row id is the last sort key, so even rows
   that tie on every key (a group of identical copies) split across blocks.
2. Per-block row counts (one row per block) give each block's offset, which
   turns a row's position inside its block into its global row index.
3. Neighbour values (lag, lead, moving frames), per-key running sums, ranks
   and first/last values are computed inside each block and corrected across
   block borders with a table of a few values per block.

Every broadcast side is bounded by the number of blocks, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from ledgerlens.session import ensure_checkpoint_dir

BLOCK = "_block"
POS = "_pos"
INDEX = "_g"
TIE = "_tie"


BLOCK_BYTES_KEY = "ledgerlens.block.bytes"
DEFAULT_BLOCK_BYTES = 128 * 1024 * 1024
MAX_BLOCKS = 100_000


def default_blocks(spark: SparkSession, df: DataFrame | None = None) -> int:
    """Number of range blocks: the cluster's parallelism, or more when the input is large.

    With a DataFrame, its estimated size (from the file sizes Spark already
    knows) is divided by ``ledgerlens.block.bytes`` (128 MiB by default), so
    each block stays a size one task sorts comfortably.  The count is capped
    at 100,000 blocks, which keeps the one-row-per-block tables small.
    """
    base = spark.sparkContext.defaultParallelism
    if df is None:
        return base
    estimate = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    per_block = int(spark.conf.get(BLOCK_BYTES_KEY, str(DEFAULT_BLOCK_BYTES)))
    return max(base, min(-(-estimate // per_block), MAX_BLOCKS))


def ordered_blocks(df: DataFrame, order: Sequence[Column], blocks: int | None = None) -> DataFrame:
    """Rows sorted into contiguous range blocks, with their block and in-block position.

    The sorted blocks are checkpointed to the session's checkpoint folder, so
    every later use of the result sees the same blocks and positions.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = blocks or default_blocks(spark, df)
    full_order = [*order, F.col(TIE)]
    tagged = df.withColumn(TIE, F.monotonically_increasing_id())
    stable = tagged.repartitionByRange(n, *full_order).sortWithinPartitions(*full_order).drop(TIE)
    stable = stable.checkpoint(eager=True)
    part = F.spark_partition_id()
    position = F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)
    return stable.select("*", part.alias(BLOCK), position.alias(POS))


def with_row_index(
    df: DataFrame, order: Sequence[Column], blocks: int | None = None
) -> tuple[DataFrame, int]:
    """Add ``_g``, the 0-based global row index in ``order``, and return the row count.

    Rows that tie on every order key get consecutive indexes in an arbitrary
    but fixed order.
    """
    spark = df.sparkSession
    b = ordered_blocks(df, order, blocks)
    sizes = sorted(tuple(r) for r in b.groupBy(BLOCK).count().collect())  # one row per block
    offsets, running = [], 0
    for block, size in sizes:
        offsets.append((block, running))
        running += size
    if not offsets:
        return b.withColumn(INDEX, F.col(POS)), 0
    offset_df = spark.createDataFrame(offsets, f"{BLOCK} int, _off long")
    indexed = b.join(F.broadcast(offset_df), BLOCK).withColumn(INDEX, F.col("_off") + F.col(POS)).drop("_off")
    return indexed, running


def _with_values_before(b: DataFrame, value: str, k: int) -> DataFrame:
    """Add ``_before`` to each block's rows: the last ``k`` values of the rows before the block, in order."""
    spark = b.sparkSession
    sizes = b.groupBy(BLOCK).agg(F.count(F.lit(1)).alias("_n"))
    ends = b.join(F.broadcast(sizes), BLOCK).filter(F.col(POS) >= F.col("_n") - k)
    held: dict[int, list] = {}
    for row in sorted(ends.select(BLOCK, POS, value).collect(), key=lambda r: (r[BLOCK], r[POS])):  # k rows per block
        held.setdefault(row[BLOCK], []).append(row[value])
    carry, before = [], []
    for block, values in held.items():
        before.append((block, carry))
        carry = [*carry, *values][-k:]
    table = spark.createDataFrame(before, f"{BLOCK} int, _before array<{b.schema[value].dataType.simpleString()}>")
    return b.join(F.broadcast(table), BLOCK)


def global_lag(
    df: DataFrame, order: Sequence[Column], value: str, default: Column | None = None,
    out: str = "previous_value", blocks: int | None = None,
) -> DataFrame:
    """Value of the previous row in one global order; ``default`` only on the first row."""
    b = _with_values_before(ordered_blocks(df, order, blocks), value, 1)
    fill = (default if default is not None else F.lit(None)).cast(df.schema[value].dataType)
    in_block = F.lag(value).over(W.partitionBy(BLOCK).orderBy(POS))
    previous = F.when(F.col(POS) > 0, in_block).when(F.size("_before") > 0, F.get("_before", F.lit(0))).otherwise(fill)
    return b.withColumn(out, previous).drop("_before", BLOCK, POS)


def global_lead(
    df: DataFrame, order: Sequence[Column], value: str, out: str = "next_value", blocks: int | None = None
) -> DataFrame:
    """Value of the next row in one global order; null on the last row."""
    b = ordered_blocks(df, order, blocks)
    firsts = sorted(tuple(row) for row in b.filter(F.col(POS) == 0).select(BLOCK, F.struct(value)).collect())  # one row per block
    after = [(block, then[1][0]) for (block, _), then in zip(firsts, firsts[1:])]
    table = df.sparkSession.createDataFrame(after, f"{BLOCK} int, _after {df.schema[value].dataType.simpleString()}")
    in_block = W.partitionBy(BLOCK).orderBy(POS)
    following = F.when(F.lead(F.lit(True)).over(in_block), F.lead(value).over(in_block)).otherwise(F.col("_after"))
    return b.join(F.broadcast(table), BLOCK, "left").withColumn(out, following).drop("_after", BLOCK, POS)


def global_moving_mean(
    df: DataFrame, order: Sequence[Column], value: str, preceding: int = 2,
    out: str = "moving_avg", blocks: int | None = None,
) -> DataFrame:
    """Mean of the non-null values of this row and the ``preceding`` rows before it."""
    b = _with_values_before(ordered_blocks(df, order, blocks), value, max(preceding, 1))
    frame = W.partitionBy(BLOCK).orderBy(POS).rowsBetween(-preceding, 0)
    # The first rows of a block also take the last values before it.
    taken = F.least(F.greatest(F.lit(preceding) - F.col(POS), F.lit(0)), F.size("_before")).cast("int")
    earlier = F.filter(F.slice("_before", F.size("_before") - taken + 1, taken), lambda x: x.isNotNull())
    total = F.coalesce(F.sum(value).over(frame), F.lit(0)) + F.aggregate(
        earlier, F.lit(0).cast("decimal(38,2)"), lambda so_far, x: (so_far + x).cast("decimal(38,2)")
    )
    count = F.count(value).over(frame) + F.size(earlier)
    # Sum of cents over the count in cents: the mean as one correctly rounded double.
    mean = (F.col("_s") * 100).cast("double") / (F.col("_c") * 100).cast("double")
    summed = b.withColumns({"_s": total, "_c": count})
    return summed.withColumn(out, F.when(F.col("_c") > 0, mean)).drop("_s", "_c", "_before", BLOCK, POS)


def ntile_from_index(index: str | Column, rows: int, buckets: int) -> Column:
    """Bucket 1..``buckets`` of a 0-based index: sizes differ by at most one, larger first."""
    g = F.col(index) if isinstance(index, str) else index
    per, extra = divmod(rows, buckets)
    big_rows = extra * (per + 1)
    in_big = (g / F.lit(per + 1)).cast("long") + 1
    if per == 0:
        return in_big.cast("int")
    in_small = F.lit(extra) + ((g - F.lit(big_rows)) / F.lit(per)).cast("long") + 1
    return F.when(g < big_rows, in_big).otherwise(in_small).cast("int")


def value_ranks(
    df: DataFrame, value: str, descending: bool, tiebreak: Sequence[Column] = (), blocks: int | None = None,
) -> tuple[DataFrame, int]:
    """Add ``_g`` (row index with tie-break), ``_rank`` and ``_dense_rank`` by one value column.

    NULL sorts after every value ascending and before every value descending.
    Ranks are computed inside each range block and corrected with one row
    per block: where a block starts with the value the previous block ended
    with, that value's first index and distinct-value count carry over.  No
    join on the value itself is needed, so a value shared by many rows costs
    nothing extra.  Returns the ranked rows and their count.
    """
    spark = df.sparkSession
    key = F.col(value).desc_nulls_first() if descending else F.col(value).asc_nulls_last()
    b = ordered_blocks(df, [key, *tiebreak], blocks)
    in_block = W.partitionBy(BLOCK).orderBy(key)
    local = b.select("*", F.rank().over(in_block).alias("_lrank"), F.dense_rank().over(in_block).alias("_ldense"))
    summary = local.groupBy(BLOCK).agg(
        F.count(F.lit(1)).alias("n"),
        F.max("_ldense").alias("distinct"),
        F.max("_lrank").alias("last_rank"),
        F.min_by(value, POS).alias("first"),
        F.max_by(value, POS).alias("last"),
    ).collect()  # one row per block
    carry, start, dense_before, previous = [], 0, 0, None
    for row in sorted(summary, key=lambda r: r[BLOCK]):
        continues = previous is not None and row["first"] == previous[0]
        first_index = previous[1] if continues else start
        dense_offset = dense_before - (1 if continues else 0)
        last_index = first_index if row["distinct"] == 1 else start + row["last_rank"] - 1
        carry.append((row[BLOCK], start, row["first"], first_index, dense_offset))
        dense_before = dense_offset + row["distinct"]
        previous = (row["last"], last_index)
        start += row["n"]
    if not carry:
        empty = local.withColumn(INDEX, F.col(POS)).withColumn("_rank", F.lit(1)).withColumn("_dense_rank", F.lit(1))
        return empty.drop("_lrank", "_ldense"), 0
    value_type = df.schema[value].dataType.simpleString()
    table = spark.createDataFrame(
        carry, f"{BLOCK} int, _start long, _first {value_type}, _first_index long, _dense_offset long"
    )
    joined = local.join(F.broadcast(table), BLOCK)
    first_of_value = F.when(F.col(value).eqNullSafe(F.col("_first")), F.col("_first_index")).otherwise(
        F.col("_start") + F.col("_lrank") - 1
    )
    ranked = joined.select(
        *[F.col(c) for c in df.columns],
        (F.col("_start") + F.col(POS)).alias(INDEX),
        (first_of_value + 1).cast("int").alias("_rank"),
        (F.col("_dense_offset") + F.col("_ldense")).cast("int").alias("_dense_rank"),
    )
    return ranked, start


def running_sums(
    df: DataFrame, key: str, order: Sequence[Column], columns: Sequence[str], blocks: int | None = None,
) -> DataFrame:
    """Per-key running sums (first row through the current row) of ``columns``, in ``order``.

    Adds ``cum_<column>`` for each column, null until a non-null value is seen.
    A null key is one group.  The work is split by range blocks, so a key
    holding a large share of the rows spreads over many tasks.
    """
    idx = ordered_blocks(df, [F.col(key).asc_nulls_first(), *order], blocks)
    frame = W.partitionBy(BLOCK, key).orderBy(POS).rowsBetween(W.unboundedPreceding, W.currentRow)
    local = idx.select("*", *[F.sum(c).over(frame).alias("_loc_" + c) for c in columns])

    # Only the first key of a block can continue from earlier blocks.
    first_keys = idx.filter(F.col(POS) == 0).select(F.col(key).alias("_fk")).distinct()
    block_sums = idx.groupBy(BLOCK, key).agg(*[F.sum(c).alias("_bs_" + c) for c in columns])
    spans = block_sums.join(F.broadcast(first_keys), block_sums[key].eqNullSafe(first_keys["_fk"])).drop("_fk")
    before = W.partitionBy(key).orderBy(BLOCK).rowsBetween(W.unboundedPreceding, -1)
    carry = spans.select(
        F.col(BLOCK).alias("_cb"), F.col(key).alias("_ck"),
        *[F.sum("_bs_" + c).over(before).alias("_carry_" + c) for c in columns],
    )
    cond = (local[BLOCK] == carry["_cb"]) & local[key].eqNullSafe(carry["_ck"])
    joined = local.join(F.broadcast(carry), cond, "left").drop("_cb", "_ck")
    for c in columns:
        loc, car = F.col("_loc_" + c), F.col("_carry_" + c)
        total = F.when(loc.isNull() & car.isNull(), F.lit(None)).otherwise(
            F.coalesce(car, F.lit(0)) + F.coalesce(loc, F.lit(0))
        )
        joined = joined.withColumn("cum_" + c, total).drop("_loc_" + c, "_carry_" + c)
    return joined.drop(BLOCK, POS)


def segment_ends(
    df: DataFrame, key: str, order: Sequence[Column], value: str,
    first: str = "first_value", last: str = "last_value", blocks: int | None = None,
) -> DataFrame:
    """Add the ``value`` of each key's first and of its last row in ``order`` to every row.

    Nulls are kept, not skipped.  Inside each range block a window gives the
    block-local first and last; a key that crosses block borders is the last
    key of one block and the first of the next, so one row per block carries
    its true first value forward and its true last value back.  There is no
    join on the key, so a key holding many rows spreads over many tasks.
    """
    spark = df.sparkSession
    b = ordered_blocks(df, [F.col(key).asc_nulls_first(), *order], blocks)
    whole = W.partitionBy(BLOCK, key).orderBy(POS).rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    local = b.select(
        "*", F.first(value, ignorenulls=False).over(whole).alias("_lfirst"),
        F.last(value, ignorenulls=False).over(whole).alias("_llast"),
    )
    summary = sorted(
        local.groupBy(BLOCK).agg(
            F.min_by(key, POS).alias("first_key"), F.min_by(value, POS).alias("first_value"),
            F.min_by("_llast", POS).alias("first_key_last"),
            F.max_by(key, POS).alias("last_key"), F.max_by(value, POS).alias("last_value"),
            F.max_by("_lfirst", POS).alias("last_key_first"),
        ).collect(),  # one row per block
        key=lambda r: r[BLOCK],
    )
    n = len(summary)
    single = [r["first_key"] == r["last_key"] for r in summary]
    # True first value of each block's first key, carried forward over borders.
    carried_first = [None] * n
    for i, row in enumerate(summary):
        if i > 0 and summary[i - 1]["last_key"] == row["first_key"]:
            carried_first[i] = carried_first[i - 1] if single[i - 1] else summary[i - 1]["last_key_first"]
        else:
            carried_first[i] = row["first_value"]
    # True last value of each block's last key, carried back over borders.
    carried_last = [None] * n
    for i in range(n - 1, -1, -1):
        row = summary[i]
        if i + 1 < n and summary[i + 1]["first_key"] == row["last_key"]:
            carried_last[i] = carried_last[i + 1] if single[i + 1] else summary[i + 1]["first_key_last"]
        else:
            carried_last[i] = row["last_value"]
    if not summary:
        return local.withColumnRenamed("_lfirst", first).withColumnRenamed("_llast", last).drop(BLOCK, POS)
    key_type = df.schema[key].dataType.simpleString()
    value_type = df.schema[value].dataType.simpleString()
    table = spark.createDataFrame(
        [(r[BLOCK], r["first_key"], carried_first[i], r["last_key"], carried_last[i]) for i, r in enumerate(summary)],
        f"{BLOCK} int, _fk {key_type}, _fv {value_type}, _lk {key_type}, _lv {value_type}",
    )
    joined = local.join(F.broadcast(table), BLOCK)
    return joined.select(
        *[F.col(c) for c in df.columns],
        F.when(F.col(key).eqNullSafe(F.col("_fk")), F.col("_fv")).otherwise(F.col("_lfirst")).alias(first),
        F.when(F.col(key).eqNullSafe(F.col("_lk")), F.col("_lv")).otherwise(F.col("_llast")).alias(last),
    )
