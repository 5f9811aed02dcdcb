"""Declared schemas of the ledger tables and readers that apply them.

Tables are read with their declared schemas instead of inferring them, so
types are stable (``decimal(18,2)`` money, ``timestamp_ntz`` times) and the
Parquet scan only materialises the columns a plan asks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


LEDGER_SCHEMAS: dict[str, StructType] = {
    "companies": _schema(
        ("id", StringType()),
        ("name", StringType()),
        ("industry", StringType()),
        ("created_at", TimestampNTZType()),
    ),
    "users": _schema(
        ("id", StringType()),
        ("name", StringType()),
        ("email", StringType()),
        ("created_at", TimestampNTZType()),
    ),
    "accounts": _schema(
        ("id", StringType()),
        ("company_id", StringType()),
        ("user_id", StringType()),
        ("name", StringType()),
        ("number", StringType()),
        ("status", StringType()),
        ("balance", MONEY),
        ("created_at", TimestampNTZType()),
    ),
    "customers": _schema(
        ("id", StringType()),
        ("name", StringType()),
        ("category", StringType()),
    ),
    "categories": _schema(
        ("id", StringType()),
        ("name", StringType()),
        ("parent_id", StringType()),
    ),
    "invoices": _schema(
        ("id", StringType()),
        ("user_id", StringType()),
        ("amount", MONEY),
        ("status", StringType()),
        ("created_at", TimestampNTZType()),
    ),
    "payments": _schema(
        ("id", StringType()),
        ("invoice_id", StringType()),
        ("amount", MONEY),
        ("created_at", TimestampNTZType()),
    ),
    "txns": _schema(
        ("id", StringType()),
        ("account_id", StringType()),
        ("customer_id", StringType()),
        ("amount", MONEY),
        ("type", StringType()),
        ("created_at", TimestampNTZType()),
        ("status", StringType()),
        ("quantity", IntegerType()),
        ("metadata", StringType()),
    ),
}


def table_path(location: str, name: str, suffix: str = ".parquet") -> str:
    """Path of table ``name`` stored under ``location``."""
    return f"{location.rstrip('/')}/{name}{suffix}"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one ledger table with its declared schema."""
    return spark.read.schema(LEDGER_SCHEMAS[name]).parquet(table_path(location, name))


def read_tables(spark: SparkSession, location: str, *names: str) -> list[DataFrame]:
    """Read several ledger tables, each once, in the order given."""
    return [read_table(spark, location, name) for name in names]


def _filesystem(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _is_single_file(spark: SparkSession, path: str) -> bool:
    hadoop_path, fs = _filesystem(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty when it does not exist)."""
    hadoop_path, fs = _filesystem(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def table_version(spark: SparkSession, location: str, name: str) -> str:
    """A short name for a table's present files, another one once any of them changes."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(location, name))
    key = F.xxhash64("path", "modificationTime", "length")  # the contents are not read
    return files.agg(F.hex(F.coalesce(F.bit_xor(key), F.lit(0)))).first()[0].lower()


def read_stream(
    spark: SparkSession, location: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a ledger table as a stream of new files, with its declared schema.

    A folder is watched for new files.  A table stored as one file is read
    through a glob that matches exactly that file, because the file source
    watches folders.  A file counts whatever its age: by default Spark would
    ignore files a week older than the newest, for good.  The price is that the
    stream's log keeps the name of every file.
    """
    path = table_path(location, name)
    if _is_single_file(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(LEDGER_SCHEMAS[name]).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
