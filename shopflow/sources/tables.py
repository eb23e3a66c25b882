"""Batch and stream readers for the shop's stored tables.

A table lives at ``<data_dir>/<name>.parquet``, which may be one Parquet file
or a folder of them.  Readers always declare the schema, so scans neither
infer types nor fail on an empty folder, and Catalyst can push filters and
column pruning into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one stored table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_changes(spark: SparkSession, path: str, pattern: str = r"shop_db\..+", streaming: bool = False) -> DataFrame:
    r"""Change entries whose ``db_name.table_name`` matches ``pattern``.

    The pattern is a regular expression over the whole qualified name, as
    change-capture subscriptions are written (``shop_db\..+`` for every
    table of one database).  Transaction markers carry an empty table name
    and match only a pattern that allows it.
    """
    from pyspark.sql import functions as F

    entries = read_table_stream(spark, path, "change_log") if streaming else spark.read.schema(TABLES["change_log"]).parquet(path)
    qualified = F.concat_ws(".", F.col("db_name"), F.col("table_name"))
    return entries.where(qualified.rlike(f"^(?:{pattern})$"))


def stream_glob(path: str) -> str:
    """A glob matching exactly ``path``.

    The file stream source needs a folder or a pattern; a pattern also lets
    a single-file table be replayed as a stream.
    """
    return path[:-1] + "[" + path[-1] + "]"


def read_table_stream(
    spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a stored table, or a folder that keeps receiving files, as a stream."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_glob(path))


def read_topic(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest") -> DataFrame:
    """Subscribe to one Kafka topic of unkeyed JSON strings.

    Needs the Kafka connector on the classpath; it is not bundled.  Returns
    the envelope of ``kafka_envelope``.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return kafka_envelope(raw)


def kafka_envelope(raw: DataFrame) -> DataFrame:
    """The envelope the jobs expect, from Kafka source rows.

    ``value`` as text, ``arrival_time`` from the broker timestamp and
    ``seq`` from partition and offset folded into one sortable number.
    Offsets order messages within a partition only.
    """
    from pyspark.sql import functions as F

    return raw.select(
        F.col("topic"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("arrival_time"),
        (F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")).alias("seq"),
    )


def stream_source(spark: SparkSession, source, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream job's input: a folder path, or a streaming DataFrame already
    shaped like table ``name`` (for example parsed Kafka messages)."""
    if isinstance(source, DataFrame):
        return source
    return read_table_stream(spark, source, name, max_files_per_trigger)
