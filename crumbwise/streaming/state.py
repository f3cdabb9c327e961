"""Epoch-keyed state tables for ``foreachBatch`` jobs.

Each micro-batch writes its outputs into partitions named by its epoch id,
with dynamic partition overwrite. A replayed epoch (after a failure or a
restart from the checkpoint) therefore overwrites its own partitions and
never duplicates rows, and it reads only the state of earlier epochs.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crumbwise.sinks.tables import write_partitioned

EPOCH = "epoch"


def write_epoch(df: DataFrame, path: str, epoch_id: int, fmt: str = "parquet",
                **options) -> None:
    """Write ``df`` as the epoch's partition of the state table at ``path``."""
    write_partitioned(df.withColumn(EPOCH, F.lit(epoch_id).cast("bigint")), path, EPOCH,
                      fmt=fmt, **options)


def read_state(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The whole state table, or None when nothing has been written yet."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except AnalysisException:
        return None


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The columns of ``schema`` from a table; empty when no micro-batch had rows for it."""
    df = read_state(spark, path)
    return spark.createDataFrame([], schema) if df is None else df.select(
        *[f.name for f in T.StructType.fromDDL(schema).fields])


def before(spark: SparkSession, path: str, epoch_id: int) -> DataFrame | None:
    """State written by epochs earlier than ``epoch_id`` (pruned by partition)."""
    df = read_state(spark, path)
    return None if df is None else df.filter(F.col(EPOCH) < epoch_id)


def upto(spark: SparkSession, path: str, epoch_id: int) -> DataFrame | None:
    """State written by ``epoch_id`` and earlier epochs."""
    df = read_state(spark, path)
    return None if df is None else df.filter(F.col(EPOCH) <= epoch_id)


def latest_version(spark: SparkSession, path: str, epoch_id: int) -> DataFrame | None:
    """The newest full-table version written before ``epoch_id``."""
    df = before(spark, path, epoch_id)
    if df is None:
        return None
    newest = df.agg(F.max(EPOCH)).first()[0]
    return None if newest is None else df.filter(F.col(EPOCH) == newest).drop(EPOCH)
