"""Writers for curated tables, quarantines and archives.

Partitioned tables use dynamic partition overwrite: loading a batch again
replaces exactly the partitions it produces and leaves the others untouched.
A job over its whole input writes to a folder of its own run instead, so
nothing of an earlier input can remain in its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_partitioned(df: DataFrame, path: str, partition_by: str | list[str],
                      fmt: str = "parquet", order_by: tuple[str, ...] = (), rebalance: bool = True, **options) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions it holds.

    Rows are rebalanced on the partition columns first, so the number of
    files follows the data's size: small partitions get one, large ones are
    split. Only adaptive execution can split them; without it, as in stream
    micro-batches, rows stay where they are, as they do with ``rebalance`` off: for
    tables of few partitions, which every task may then write to. Rows of a file
    are ordered by ``order_by``.
    """
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    if rebalance and df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
        df = df.hint("rebalance", *cols)
    if order_by:
        df = df.sortWithinPartitions(*cols, *order_by)
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .options(**options)
     .partitionBy(*cols)
     .format(fmt)
     .save(path))


def write_table(df: DataFrame, path: str, fmt: str = "parquet", **options) -> None:
    """Write ``df`` to ``path``, replacing what was there."""
    df.write.mode("overwrite").options(**options).format(fmt).save(path)


def read_written(df: DataFrame, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """What ``df`` was written as at ``path``; an output without rows reads as an empty table."""
    return df.sparkSession.read.schema(df.schema).options(**options).format(fmt).load(path)


def write_quarantine(validated: DataFrame, path: str, columns: list[str]) -> DataFrame:
    """Rejected messages with their reason, untouched, partitioned by batch; read back.

    Rerunning a batch replaces that batch's partition, so each message is
    written once however often the run repeats.
    """
    rejects = validated.filter(validated["reject_reason"].isNotNull()).select(*columns)
    write_partitioned(rejects, path, "batch_id")
    return read_written(rejects, path).select(*columns)


def write_gzip_csv_by_batch(df: DataFrame, path: str, batch_col: str = "batch_id") -> None:
    """Gzip CSV with a header, one folder per batch; batches without rows write nothing.

    Nulls are written as empty fields and read back as null; empty text is
    quoted so it stays distinguishable from null.
    """
    write_partitioned(df, path, batch_col, fmt="csv", header="true", compression="gzip",
                      nullValue="", emptyValue='""', timestampNTZFormat="yyyy-MM-dd HH:mm:ss")


def staged(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as a Parquet table and return it read back.

    Jobs that derive several outputs from one expensive result (validated
    messages) stage it here instead of recomputing it per output: the table
    sits in the job's shared folder, so later steps read only the columns
    they need and survive lost executors without recomputing it. Rows stay in
    the tasks that made them, since moving whole messages once more costs more
    than all later steps gain from it.
    """
    write_table(df, path)
    return read_written(df, path)
