"""Session-level settings and the storage locations jobs write to.

Jobs never pick machine-local folders: written tables go under the output
root (``ledgerlens.output.dir`` if set, else the session's warehouse
directory) and lineage cuts go to the checkpoint folder the cluster names in
``spark.checkpoint.dir``.  Every write lands in a folder made fresh for that
run, so a rerun never has to delete anything to replace a table.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "ledgerlens.output.dir"
PYTHON_BATCH_KEY, PYTHON_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20


def output_root(spark: SparkSession) -> str:
    """Root folder under which jobs write their tables."""
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, keeping a folder that is already set."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_checkpoint_base(spark))


def run_id() -> str:
    """A unique, time-ordered name for one run's output folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"run-{stamp}-{uuid.uuid4().hex[:8]}"


def fresh_folder(spark: SparkSession, *parts: str) -> str:
    """A new folder path under the output root that no earlier run has used."""
    return "/".join([output_root(spark), "ledgerlens", *parts, run_id()])


def enable_json_last_key_wins(spark: SparkSession) -> None:
    """Let JSON parsing accept repeated object keys, keeping the last value."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def shared_checkpoint_base(spark: SparkSession) -> str:
    """The shared checkpoint folder: ``spark.checkpoint.dir``, not its per-application subfolder.

    Streaming queries keep their offsets and state here, so a restarted
    application finds them again.  Without the setting, the folder already
    given to ``setCheckpointDir`` is used, and failing that a folder under
    the output root.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    return f"{output_root(spark)}/_checkpoints"


def limit_python_batches(spark: SparkSession) -> None:
    """Send long texts to Python workers in small batches, which bounds the memory that each worker keeps.

    Only lowers the limit; a session that already has a lower one keeps it.
    """
    current = int(spark.conf.get(PYTHON_BATCH_KEY).rstrip("b"))
    if current > PYTHON_BATCH_BYTES:
        spark.conf.set(PYTHON_BATCH_KEY, str(PYTHON_BATCH_BYTES))
