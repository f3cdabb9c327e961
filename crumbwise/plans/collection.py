"""Collection end to end: fetched responses become a published feed, which is then loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crumbwise.operators.numbering import numbered
from crumbwise.operators.trajectory import CURATED_COLUMNS
from crumbwise.plans.breadcrumbs import validated_crumbs
from crumbwise.plans.ingest import load_breadcrumbs
from crumbwise.sinks.tables import write_table
from crumbwise.sources import snapshot
from crumbwise.sources.tables import SCHEMAS, read_table
from crumbwise.workspace import fresh_dir

def publish_responses(responses: DataFrame, feed: str, published_at: Column | None = None) -> None:
    """Write every reading of the responses (batch_id, vehicle_id, body) as one message of the feed folder ``feed``.

    ``seq`` ascends by batch, vehicle number and place in the response. The
    folder can be read wherever a message table can, by batch or as a stream.
    """
    readings = snapshot.explode_responses(responses).withColumn("_number", F.expr("try_cast(vehicle_id as bigint)"))
    moment = F.current_timestamp().cast("timestamp_ntz") if published_at is None else published_at
    messages = numbered(readings, "batch_id", "_number", "vehicle_id", "pos").withColumn("published_at", moment).withColumnRenamed(
        "element", "value")
    write_table(messages.select(*SCHEMAS["crumb_messages"].fieldNames()), f"{feed}/crumb_messages.parquet")


def collect_breadcrumbs(responses: DataFrame) -> DataFrame:
    """Publish the readings of fetched responses, consume that feed and load the breadcrumb table.

    Returns the loaded rows with the batch, vehicle and place each came from.
    """
    spark = responses.sparkSession
    base = fresh_dir(spark, "breadcrumb_collection")
    publish_responses(responses, f"{base}/feed")
    loaded = load_breadcrumbs(validated_crumbs(spark, f"{base}/feed", keep=("published_at", "value"), by_trip=False),
                              spark.createDataFrame([], SCHEMAS["trips"]), f"{base}/tables")
    origin = read_table(spark, f"{base}/feed", "crumb_messages").select("seq", "batch_id", "vehicle_id", "pos")
    return origin.join(loaded, "seq").select("batch_id", "vehicle_id", "pos", *CURATED_COLUMNS[1:])
