"""Shard placement by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of
prime size. Shards take turns claiming the first free slot of their order until the
table is full, so each holds an equal part (within one slot), and a change in
the list of shards moves few keys. The table is broadcast; placing a row is one hash and
one lookup, without a shuffle, so a frequent value of any other column does
not matter.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbwise.sources.tables import table_path

SLOTS = 65_537  # prime


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The number of the shard that owns each slot; ``slots`` must be prime and exceed the shards."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct names, at least one and no more than slots")
    if any(slots % k == 0 for k in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("slots must be prime")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    at = [int.from_bytes(d[:8], "big") % slots for d in digests]
    step = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    owner, free = [-1] * slots, slots
    while free:
        for shard in range(len(shards)):
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % slots
            owner[at[shard]] = shard
            free -= 1
            if not free:
                break
    return owner


def place(rows: DataFrame, shards: list[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row, by a hash of ``key``.

    Equal keys share a shard; null keys count as one key. The broadcast
    table has ``slots`` rows, whatever the input.
    """
    table = rows.sparkSession.createDataFrame(
        [(slot, shards[owner]) for slot, owner in enumerate(lookup_table(shards, slots))], "slot int, shard string")
    slot = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(slots)).cast("int")
    return (rows.drop("slot", "shard").withColumn("slot", slot).join(F.broadcast(table), "slot", "left")
            .select(*[c for c in rows.columns if c not in ("slot", "shard")], "slot", "shard"))


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 64) -> DataFrame:
    """Which training shard does each document belong to, with the size of its text."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    placed = place(docs.select("doc_id", "source", "text"), [f"shard-{k:05d}" for k in range(shards)])
    return placed.select("doc_id", "source", F.coalesce(F.octet_length("text"), F.lit(0)).alias("text_bytes"),
                         "slot", "shard")
