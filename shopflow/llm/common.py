"""What several corpus operators share on the Spark side."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.session import fresh_folder, shared_root

#: Places in the bitmap of ``possibly_in``, and in each part of it that Spark builds.
PLACES, PART = 1 << 25, 1 << 15


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps start from files that every executor can reach, so a lost
    executor costs no recomputation of what came before.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """A reliable checkpoint of a table of ids and numbers."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def learnable(key) -> F.Column:
    """True for rows that models may learn from; the others are held out to measure them."""
    return F.crc32(key.cast("string").cast("binary")) % 3 != 1


def possibly_in(keys: DataFrame, key: str) -> Column:
    """True for all rows whose key is among ``keys``, and for few others.

    Filtering by it before a join keeps most other rows out of the shuffle.  It
    takes 4 MB however many keys there are; the more, the more others pass.
    """
    place = F.pmod(F.xxhash64(key), F.lit(PLACES))
    parts = keys.select(place.alias("place")).groupBy(F.floor(F.col("place") / PART).alias("part")).agg(F.bitmap_construct_agg(F.col("place") % PART).alias("bits"))
    bits = np.zeros((PLACES // PART, PART // 8), dtype=np.uint8)
    for row in parts.collect():
        bits[row["part"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    shared = keys.sparkSession.sparkContext.broadcast(bits.ravel())

    @F.pandas_udf("boolean")
    def is_set(places: pd.Series) -> pd.Series:
        at = places.to_numpy()
        return pd.Series((shared.value[at >> 3] >> (at & 7) & 1).astype(bool))

    return is_set(place)
