"""The dashboard's figures per day and hour, kept current as logs arrive.

Three keyed tables know what now counts: each device's first launch of a day, its
first launch ever, and each order's latest version.  When a micro-batch changes
one of them, the hour that it leaves loses what it gains elsewhere.  Only these
corrections are added to the small hour table, so reports never read the logs,
and a row of any age corrects every hour that it affects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.timeparts import utc_date_of_millis, utc_hour_of_millis
from shopflow.operators import activity, changes
from shopflow.operators.common import as_date, hours_of_day
from shopflow.sources.filesets import FileSets, folders_with, writer_of
from shopflow.sources.sinks import KeyedTable, partition_values
from shopflow.sources.tables import stream_source
from shopflow.streaming.runner import start

FIGURES = ["dau", "new_devices", "orders", "priced", "amount"]
BUCKETS = 16
COMPACT_AT = 16


def hour_table(target: str) -> FileSets:
    return FileSets(f"{target}/hours")


def _kept(target: str) -> dict[str, KeyedTable]:
    """What counts now, each with the figures that a row of it stands for."""
    first, last = [F.col("ts"), F.col("seq")], [F.col("seq"), F.col("row_index")]
    return {
        "visits": KeyedTable(f"{target}/visits", ["day", "mid"], first, "first", "day"),
        "devices": KeyedTable(f"{target}/devices", ["mid"], first, "first", "bucket"),
        "orders": KeyedTable(f"{target}/orders", ["id"], last, "last", "bucket"),
    }


def _bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def _figures(**known: Column) -> list[Column]:
    return [known.get(name, F.lit(0)).cast("decimal(26,2)" if name == "amount" else "long").alias(name) for name in FIGURES]


def _sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy("day", "hour").agg(*[F.sum(name).cast("decimal(26,2)" if name == "amount" else "long").alias(name) for name in FIGURES])


def corrections(table: KeyedTable, rows: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """The rows that now win their key, and what they change per day and hour.

    ``rows`` has a row for each key with its ``day``, ``hour`` and figures.  A
    row that takes another's place adds its own figures and takes away those
    of the other.
    """
    spark = rows.sparkSession
    earlier = table.versions(spark, only=partition_values(rows, table.partition_col), before=batch_id)
    places = ["day", "hour", *FIGURES]
    if earlier is None:
        return rows, rows.select(places)
    order = F.struct(*table.winner)
    best = table.one_per_key(earlier.join(rows.select(table.keys), table.keys, "left_semi"))
    best = best.select(*table.keys, F.struct(*places).alias("replaced"), order.alias("kept"))
    better = F.col("kept").isNull() | (order < F.col("kept") if table.pick == "first" else order > F.col("kept"))
    won = rows.join(best, table.keys, "left").where(better)
    taken = won.where(F.col("kept").isNotNull()).select("replaced.*")
    taken = taken.select("day", "hour", *[(-F.col(name)).cast(rows.schema[name].dataType).alias(name) for name in FIGURES])
    return won.drop("replaced", "kept"), won.select(places).unionByName(taken)


def start_dashboard_stream(
    spark: SparkSession, launches, change_log, target: str, checkpoint: str, processing_time: str | None = "5 seconds", max_files_per_trigger: int | None = None
):
    """Keep the hour table under ``target`` from launch logs and the change log."""
    hours, kept = hour_table(target), _kept(target)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        cached = [batch]
        try:
            if batch.isEmpty():
                return
            one = F.lit(1)
            seen = activity.usable(batch.where(F.col("kind") == "launch"))
            seen = seen.select("mid", "ts", "seq", utc_date_of_millis(F.col("ts")).alias("day"), utc_hour_of_millis(F.col("ts")).alias("hour"))
            ordered = batch.where(F.col("kind") == "order").select("id", "seq", "row_index", F.col("create_date").alias("day"), F.col("create_hour").alias("hour"), "total_amount")
            amount = {"orders": one, "priced": F.col("total_amount").isNotNull(), "amount": F.coalesce("total_amount", F.lit(0))}
            rows = {
                "visits": seen.select("*", *_figures(dau=one)),
                "devices": seen.select("*", *_figures(new_devices=one), _bucket("mid").alias("bucket")),
                "orders": ordered.select("id", "seq", "row_index", "day", "hour", *_figures(**amount), _bucket("id").alias("bucket")),
            }
            won, changed = {}, None
            for name, table in kept.items():
                candidates = table.one_per_key(rows[name].withColumn("written", F.lit(""))).drop("written").persist()
                won[name], own = corrections(table, candidates, batch_id)
                won[name] = won[name].persist()
                cached += [candidates, won[name]]
                changed = own if changed is None else changed.unionByName(own)
            # Corrections first: if what follows fails, the batch works them out again.
            hours.add(_sums(changed), writer_of(batch), batch_id)
            for name, table in kept.items():
                table.write_batch(won[name], batch_id)
            full = folders_with(hours.record(spark), COMPACT_AT)
            if full:
                hours.merge(spark, full, _sums)
        finally:
            for rows_ in cached:
                rows_.unpersist()

    seen = stream_source(spark, launches, "startup_logs", max_files_per_trigger).select(F.lit("launch").alias("kind"), "seq", "mid", "ts")
    ordered = changes.order_versions(stream_source(spark, change_log, "change_log", max_files_per_trigger))
    ordered = ordered.select(F.lit("order").alias("kind"), "seq", "row_index", "id", "create_date", "create_hour", "total_amount")
    return start(seen.unionByName(ordered, allowMissingColumns=True), write_batch, checkpoint, "dashboard_hours", processing_time)


def read_hours(spark: SparkSession, target: str) -> DataFrame | None:
    """One row per day and hour with a first launch or an order."""
    rows = hour_table(target).rows(spark)
    if rows is None:
        return None
    return _sums(rows).where("dau > 0 OR orders > 0").select("day", "hour", "dau", "new_devices", "orders", F.when(F.col("priced") > 0, F.col("amount")).alias("order_amount"))


def day_totals(hours: DataFrame, day) -> DataFrame:
    """A day's headline numbers from the hour table alone."""
    return hours.where(F.col("day") == F.lit(as_date(day))).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("dau", "new_devices", "orders", "order_amount")]
    )


def hour_compare(spark: SparkSession, hours: DataFrame, day, figure: str) -> DataFrame:
    """One figure by hour for a day and the day before, all 24 hours filled, from the hour table alone."""
    today = as_date(day)
    yesterday = today.fromordinal(today.toordinal() - 1)
    of = lambda d, name: F.coalesce(F.sum(F.when(F.col("day") == F.lit(d), F.col(figure))), F.lit(0)).cast("double").alias(name)
    both = hours.where(F.col("day").isin(today, yesterday)).groupBy("hour").agg(of(today, "today"), of(yesterday, "yesterday"))
    filled = [F.coalesce(c, F.lit(0.0)).alias(c) for c in ("today", "yesterday")]
    return hours_of_day(spark).join(both, "hour", "left").select("hour", *filled)
