"""Register the curated tables in the Spark catalog as external Parquet tables.

Jobs write each version of a table to a folder of its own and then point the
table's name at it, so readers see the old version or the new one, never a mixture.
A reset gives ``trip`` and ``breadcrumb`` new, empty folders and leaves the old
files in place; ``stop_event`` is created only if absent. Key and label constraints are
not enforced by Parquet; ``operators.trips.trip_violations`` and
``orphan_breadcrumbs`` report rows that break them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

TABLE_DDL = {
    "trip": ("trip_id BIGINT, route_id INT, vehicle_id INT, service_key STRING, "
             "direction STRING", ""),
    "breadcrumb": ("seq BIGINT, tstamp TIMESTAMP_NTZ, latitude DOUBLE, longitude DOUBLE, "
                   "speed DOUBLE, trip_id BIGINT, service_date DATE",
                   "PARTITIONED BY (service_date)"),
    "stop_event": ("seq BIGINT, vehicle_number INT, route_number INT, direction STRING, "
                   "service_key STRING, trip_id BIGINT, batch_id DATE",
                   "PARTITIONED BY (batch_id)"),
}
REPLACED = ("trip", "breadcrumb")


def _full(name: str, database: str | None) -> str:
    return f"{database}.{name}" if database else name


def create_tables(spark: SparkSession, location: str, replace: bool = True,
                  database: str | None = None) -> list[str]:
    """Create the three curated tables under ``location``; returns their names.

    With ``replace``, ``trip`` and ``breadcrumb`` start empty.
    """
    names = []
    for name, (columns, partitioning) in TABLE_DDL.items():
        full = _full(name, database)
        if replace and name in REPLACED:
            spark.sql(f"DROP TABLE IF EXISTS {full}")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {full} ({columns}) USING parquet "
                  f"{partitioning} LOCATION '{location.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}'")
        names.append(full)
    return names


def point_table(spark: SparkSession, name: str, path: str, database: str | None = None) -> None:
    """Let a curated table hold the version written to ``path``."""
    full = _full(name, database)
    if TABLE_DDL[name][1]:
        # The partitions known so far belong to the folder before.
        spark.sql(f"DROP TABLE {full}")
        spark.sql(f"CREATE TABLE {full} ({TABLE_DDL[name][0]}) USING parquet {TABLE_DDL[name][1]} LOCATION '{path}'")
        spark.sql(f"MSCK REPAIR TABLE {full}")
    else:
        spark.sql(f"ALTER TABLE {full} SET LOCATION '{path}'")
    spark.catalog.refreshTable(full)
