"""Intermediate results: where they are stored, and how rows that can't matter are kept out of shuffles."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; without one, a folder beside the warehouse is named and set."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        folder = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "checkpoints")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def may_hold(keys: DataFrame, key: str, words: int = 1 << 15) -> Column:
    """Whether the long column `key` may be among the one column of `keys`, by a bitmap of `words` 64-bit words.

    It spares most other rows a shuffle; rows that pass by chance are sorted out by the join that follows.
    """
    spots = keys.select(F.pmod(F.col(keys.columns[0]), F.lit(64 * words)).alias("spot"))
    bits = spots.select(F.expr("cast(spot div 64 as int)").alias("at"), F.expr("shiftleft(1L, cast(spot % 64 as int))").alias("bits"))
    every = keys.sparkSession.range(words).select(F.col("id").cast("int").alias("at"), F.lit(0).cast("long").alias("bits"))
    bitmap = bits.unionByName(every).groupBy("at").agg(F.bit_or("bits").alias("bits")).agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "bits"))), lambda x: x["bits"]).alias("map"))
    spot = F.pmod(F.col(key), F.lit(64 * words))
    return F.getbit(F.get(bitmap.scalar(), F.floor(spot / 64).cast("int")), (spot % 64).cast("int")) == 1
