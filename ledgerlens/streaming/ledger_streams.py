"""Tables kept current from the transaction stream.

Two designs, chosen by what each table needs:

* Figures that a batch can't give alone (balances, the newest transaction,
  settled invoices, alerts of same-day repeats) are a Structured Streaming
  aggregation in ``update`` mode.  The state store holds one value per key, and
  every micro-batch hands the keys it changed to ``foreachBatch``, which appends
  them, tagged with the batch id, to a change log.  The table is the change log
  reduced to the latest batch's row per key.
* Daily totals keep no state: each micro-batch appends its own per-key counts
  and sums, and the table sums them per key.  Rows may arrive months late and
  some are dated in the future, which would push an event-time watermark past
  rows that still have to count; without state nothing has to be evicted, so no
  row is ever dropped for lateness.

Restarts are exact: offsets (and state) live in the checkpoint folder under
``spark.checkpoint.dir``.  A batch replayed after a failure logs the same
rows under the same batch id, and both readings of the change log reduce
those duplicates to one, so nothing is lost or counted twice.  Reading the
table is a partial aggregation, so no key is gathered in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructField, StructType

from ledgerlens.functions.columns import CREDIT, DEBIT, amount_if, signed_amount
from ledgerlens.session import run_id, shared_checkpoint_base
from ledgerlens.sources.tables import list_folder, read_stream, table_path

BATCH = "_batch"
SNAPSHOT_EVERY = 20
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) instead of executor memory.

    Only replaces the in-memory default; a provider the session already names
    is left alone.  A restarted query keeps the provider recorded in its
    checkpoint.
    """
    current = spark.conf.get(STATE_STORE_KEY, None) or ""
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_STATE_STORE)


def stream_home(spark: SparkSession, name: str, source: str) -> str:
    """Folder of one stream's checkpoint and change log, stable across restarts."""
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{shared_checkpoint_base(spark)}/ledgerlens-stream-tables/{name}-{tag}"


def run_upsert_stream(
    updates: DataFrame, name: str, source: str, keys: Sequence[str], available_now: bool = True
) -> str:
    """Run a streaming aggregation and append each batch's changed rows to a change log.

    Returns the change-log folder.  With ``available_now`` the query
    processes everything present and stops; otherwise it keeps running.
    """
    spark = updates.sparkSession
    use_disk_backed_state(spark)
    home = stream_home(spark, name, source)
    changes = f"{home}/changes"

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn(BATCH, F.lit(batch_id).cast("long"))
        tagged.write.mode("append").partitionBy(BATCH).parquet(changes)

    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(append_batch)
        .option("checkpointLocation", f"{home}/checkpoint")
        .queryName(f"{name}_{hashlib.sha1(home.encode()).hexdigest()[:8]}")
    )
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return changes


def _txns_stream(spark: SparkSession, location: str, max_files_per_trigger: int | None) -> DataFrame:
    return read_stream(spark, location, "txns", max_files_per_trigger)


def account_balances(
    spark: SparkSession, location: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per account: credits, debits, signed balance and count, kept current from the stream."""
    stream = _txns_stream(spark, location, max_files_per_trigger).filter(F.col("account_id").isNotNull())
    updates = stream.groupBy("account_id").agg(
        F.sum(amount_if(CREDIT)).alias("_c"),
        F.sum(amount_if(DEBIT)).alias("_d"),
        F.sum(signed_amount()).alias("_b"),
        F.count(F.lit(1)).alias("tx_count"),
    )
    changes = run_upsert_stream(updates, "account_balances", table_path(location, "txns"), ["account_id"])
    table = _stream_table(spark, changes, updates.schema, ["account_id"], "latest")
    zero = F.lit(0)
    return table.select(
        "account_id",
        F.coalesce("_c", zero).cast("decimal(38,2)").alias("total_credits"),
        F.coalesce("_d", zero).cast("decimal(38,2)").alias("total_debits"),
        F.coalesce("_b", zero).cast("decimal(38,2)").alias("balance"),
        F.col("tx_count").cast("bigint").alias("tx_count"),
    )


def latest_per_account(
    spark: SparkSession, location: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per account: its newest dated transaction (by time, then id), kept current from the stream."""
    stream = _txns_stream(spark, location, max_files_per_trigger).filter(
        F.col("account_id").isNotNull() & F.col("created_at").isNotNull()
    )
    updates = stream.groupBy("account_id").agg(
        F.max(F.struct("created_at", "id", "amount", "type")).alias("_newest")
    )
    changes = run_upsert_stream(updates, "latest_transaction", table_path(location, "txns"), ["account_id"])
    table = _stream_table(spark, changes, updates.schema, ["account_id"], "latest")
    return table.select(
        "account_id", "_newest.id", "_newest.amount", "_newest.created_at", "_newest.type"
    )


def run_delta_stream(
    stream: DataFrame,
    name: str,
    source: str,
    keys: Sequence[str],
    additive: Callable[[DataFrame], DataFrame],
    available_now: bool = True,
) -> str:
    """Append each micro-batch's own per-key figures (``additive``) to a change log.

    No state is kept between batches, so any lateness is accepted and the
    cost of a batch depends only on its own rows.  The table is the sum of
    the logged figures per key (see ``read_stream_table``).
    """
    spark = stream.sparkSession
    home = stream_home(spark, name, source)
    changes = f"{home}/changes"

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        figures = additive(batch).withColumn(BATCH, F.lit(batch_id).cast("long"))
        figures.write.mode("append").partitionBy(BATCH).parquet(changes)

    writer = (
        stream.writeStream.foreachBatch(append_batch)
        .option("checkpointLocation", f"{home}/checkpoint")
        .queryName(f"{name}_{hashlib.sha1(home.encode()).hexdigest()[:8]}")
    )
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return changes


def _logged_batches(spark: SparkSession, changes: str) -> list[int]:
    prefix = f"{BATCH}="
    return sorted(int(n[len(prefix):]) for n in list_folder(spark, changes) if n.startswith(prefix))


def _latest_snapshot(spark: SparkSession, home: str) -> tuple[int, str] | None:
    """(last batch folded in, folder) of the newest complete snapshot, if any."""
    done = [
        (int(n[len("upto="):].split("_")[0]), n) for n in list_folder(spark, f"{home}/snapshots")
        if n.startswith("upto=") and "_SUCCESS" in list_folder(spark, f"{home}/snapshots/{n}")
    ]
    return max(done) if done else None


def _reduce(rows: DataFrame, keys: Sequence[str], values: Sequence[str], how: str) -> DataFrame:
    if how == "latest":
        latest = F.max_by(F.struct(*values), F.col(BATCH)).alias("_row")
        return rows.groupBy(*keys).agg(latest).select(*keys, *[F.col("_row." + v).alias(v) for v in values])
    once = rows.groupBy(BATCH, *keys).agg(*[F.max(v).alias(v) for v in values])
    return once.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])


def read_stream_table(
    spark: SparkSession, home: str, schema: StructType, keys: Sequence[str], how: str
) -> DataFrame:
    """The table a stream keeps, from its newest snapshot and the batches logged after it.

    ``how`` is ``"latest"`` (each key's row from its latest batch) or
    ``"sum"`` (each key's figures summed over batches, a replayed batch
    counted once).  The change log is partitioned by batch id, so batches
    already folded into the snapshot are never read.
    """
    values = [f.name for f in schema.fields if f.name not in keys]
    tagged = StructType([*schema.fields, StructField(BATCH, LongType())])
    newest = _latest_snapshot(spark, home)
    upto = newest[0] if newest else None
    parts = []
    if newest is not None:
        snap = spark.read.schema(schema).parquet(f"{home}/snapshots/{newest[1]}")
        parts.append(snap.withColumn(BATCH, F.lit(upto).cast("long")))
    batches = _logged_batches(spark, f"{home}/changes")
    if any(upto is None or b > upto for b in batches):
        log = spark.read.schema(tagged).parquet(f"{home}/changes")
        parts.append(log.filter(F.col(BATCH) > F.lit(-1 if upto is None else upto)))
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return _reduce(rows, keys, values, how)


def compact_stream_table(
    spark: SparkSession, home: str, schema: StructType, keys: Sequence[str], how: str, every: int | None = None
) -> None:
    """Fold logged batches into a new snapshot once ``every`` batches follow the newest one.

    Run it while the stream is stopped (the jobs here call it after their
    run).  The snapshot goes to a new folder named for the last batch it
    holds; nothing is deleted, and reads skip the folded batches.
    """
    newest = _latest_snapshot(spark, home)
    upto = newest[0] if newest else None
    batches = [b for b in _logged_batches(spark, f"{home}/changes") if upto is None or b > upto]
    if len(batches) < (every or SNAPSHOT_EVERY):
        return
    table = read_stream_table(spark, home, schema, keys, how)
    typed = table.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    typed.write.parquet(f"{home}/snapshots/upto={max(batches)}_{run_id()}")


def _stream_table(
    spark: SparkSession, changes: str, schema: StructType, keys: Sequence[str], how: str
) -> DataFrame:
    home = changes.rsplit("/", 1)[0]
    compact_stream_table(spark, home, schema, keys, how)
    return read_stream_table(spark, home, schema, keys, how)


def _day_figures(batch: DataFrame) -> DataFrame:
    return batch.groupBy("account_id", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("tx_count"), F.sum("amount").alias("_total")
    )


def daily_totals(spark: SparkSession, location: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per account and day: count and amount, updated as late rows arrive, however late."""
    stream = _txns_stream(spark, location, max_files_per_trigger).filter(
        F.col("account_id").isNotNull() & F.col("created_at").isNotNull()
    )
    schema = StructType([
        StructField("account_id", StringType()), StructField("day", DateType()),
        StructField("tx_count", LongType()), StructField("_total", DecimalType(28, 2)),
    ])
    changes = run_delta_stream(stream, "daily_totals", table_path(location, "txns"), ["account_id", "day"], _day_figures)
    table = _stream_table(spark, changes, schema, ["account_id", "day"], "sum")
    return table.select(
        "account_id", "day", F.col("tx_count").cast("bigint").alias("tx_count"),
        F.coalesce("_total", F.lit(0)).cast("decimal(38,2)").alias("total"),
    )


def duplicate_alerts(
    spark: SparkSession, location: str, min_count: int = 2, max_files_per_trigger: int | None = None
) -> DataFrame:
    """One alert per (account, amount, day) once it has ``min_count`` rows, with its latest count.

    The state counts every group, so the batch in which a group reaches
    ``min_count`` writes its alert, and later batches write its new count.
    """
    stream = _txns_stream(spark, location, max_files_per_trigger).filter(
        F.col("account_id").isNotNull() & F.col("amount").isNotNull() & F.col("created_at").isNotNull()
    )
    keys = ["account_id", "amount", "day"]
    groups = stream.groupBy("account_id", "amount", F.to_date("created_at").alias("day"))
    alerts = groups.agg(F.count(F.lit(1)).alias("repetitions")).filter(F.col("repetitions") >= min_count)
    changes = run_upsert_stream(alerts, f"duplicate_alerts_{min_count}", table_path(location, "txns"), keys)
    return _stream_table(spark, changes, alerts.schema, keys, "latest")


def _settled_at() -> Column:
    """The earliest payment time at which the dated payments so far cover the invoice amount."""
    paid_by = F.struct(
        F.lit(0).cast("decimal(38,2)").alias("total"),
        F.lit(None).cast("timestamp_ntz").alias("last"),
        F.lit(None).cast("timestamp_ntz").alias("settled"),
    )

    def settled(so_far: Column) -> Column:
        return F.coalesce(so_far["settled"], F.when(so_far["total"] >= F.col("invoice.amount"), so_far["last"]))

    def add(so_far: Column, payment: Column) -> Column:
        # Payments of one time count together, so the total is judged when the time moves on.
        moved = payment["created_at"] > so_far["last"]
        return F.struct(
            (so_far["total"] + payment["amount"]).cast("decimal(38,2)").alias("total"),
            payment["created_at"].alias("last"),
            F.when(moved, settled(so_far)).otherwise(so_far["settled"]).alias("settled"),
        )

    return F.aggregate(F.array_sort("payments"), paid_by, add, settled)


def invoice_settlement(
    spark: SparkSession, location: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per invoice: what was paid and when that covered its amount, kept current from invoices and payments.

    Both streams feed one state per invoice id, which waits for whichever side
    comes later and never expires: the invoice's own row, its paid total and
    its dated payments.  An id appears once its invoice has arrived.
    """
    nothing = F.lit(None)
    payment = F.struct("created_at", "amount").alias("payment")
    invoices = read_stream(spark, location, "invoices", max_files_per_trigger)
    payments = read_stream(spark, location, "payments", max_files_per_trigger).filter(F.col("invoice_id").isNotNull())
    paid = payments.select("invoice_id", nothing.cast("struct<amount:decimal(18,2),user_id:string,status:string>").alias("invoice"), payment)
    sent = invoices.select(
        F.col("id").alias("invoice_id"),
        F.struct("amount", "user_id", "status").alias("invoice"),
        nothing.cast(paid.schema["payment"].dataType).alias("payment"),
    )
    counts = F.col("payment.created_at").isNotNull() & F.col("payment.amount").isNotNull()
    updates = (
        sent.union(paid)
        .groupBy("invoice_id")
        .agg(
            F.max("invoice").alias("invoice"),
            F.coalesce(F.sum("payment.amount"), F.lit(0)).cast("decimal(38,2)").alias("paid"),
            F.collect_list(F.when(counts, F.col("payment"))).alias("payments"),
        )
        .filter(F.col("invoice").isNotNull())
        .select("invoice_id", "invoice.user_id", "invoice.status", "invoice.amount", "paid", _settled_at().alias("settled_at"))
    )
    changes = run_upsert_stream(updates, "invoice_settlement", table_path(location, "invoices"), ["invoice_id"])
    return _stream_table(spark, changes, updates.schema, ["invoice_id"], "latest")
