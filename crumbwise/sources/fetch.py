"""Fetch one response per vehicle and day, in parallel on the executors.

The roster is spread over tasks and each task fetches its vehicles with
the injected ``fetch`` function, so a cluster polls many vehicles at once
instead of one after another. A failed fetch is a row with its status and
error, never a lost vehicle. Write the responses before using them twice:
a retried task would fetch again.
"""

from __future__ import annotations

import http.client
import os
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crumbwise.sinks.tables import write_partitioned

RESPONSE_SCHEMA = T.StructType([
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("batch_id", T.DateType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

Fetch = Callable[[str], tuple[int | None, str | None, str | None]]


def url_fetch(url: str, timeout: float = 30.0) -> tuple[int | None, str | None, str | None]:
    """GET ``url``; returns (status, body, error).

    ``file://`` URLs naming a folder read its part files in name order,
    which lets a job replay responses mirrored to shared storage.
    """
    if url.startswith("file://"):
        path = url[len("file://"):]
        if os.path.isdir(path):
            parts = sorted(n for n in os.listdir(path) if not n.startswith((".", "_")))
            body = "".join(open(os.path.join(path, n), encoding="utf-8").read() for n in parts)
            return 200, body, None
        if not os.path.exists(path):
            return 404, None, "HTTP 404"
    try:
        with urllib.request.urlopen(url, timeout=timeout) as r:
            return r.status, r.read().decode("utf-8"), None
    except urllib.error.HTTPError as e:
        return e.code, None, f"HTTP {e.code}"
    except (OSError, http.client.HTTPException, ValueError) as e:  # ValueError: a body that is not UTF-8
        return None, None, ("timeout" if isinstance(e, TimeoutError) else str(e))


def fetch_by_vehicle(requests: DataFrame, url_template: str, fetch: Fetch = url_fetch,
                     partitions: int | None = None) -> DataFrame:
    """One response row per (vehicle_id, batch_id) request.

    ``url_template`` is formatted with ``vehicle_id`` and ``batch_id``
    (ISO date). ``partitions`` sets how many tasks fetch in parallel.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for vid, day in zip(pdf["vehicle_id"], pdf["batch_id"]):
                url = url_template.format(vehicle_id=vid, batch_id=day.isoformat())
                status, body, error = fetch(url)
                out.append((vid, day, url, status, body, error))
            yield pd.DataFrame(out, columns=[f.name for f in RESPONSE_SCHEMA.fields])

    req = requests.select("vehicle_id", "batch_id")
    req = req.repartition(partitions) if partitions else req
    return req.mapInPandas(run, RESPONSE_SCHEMA)


def usable_responses(responses: DataFrame) -> DataFrame:
    """Responses with status 200 whose body is a JSON array (an empty one counts)."""
    arr = F.from_json(F.col("body"), "array<string>")
    return responses.filter((F.col("status") == 200) & arr.isNotNull())


def publish_messages(messages: DataFrame, path: str) -> None:
    """Publish messages as UTF-8 JSON text lines, one folder per batch.

    A rerun of a batch replaces that batch's folder.
    """
    write_partitioned(messages.select("batch_id", "value"), path, "batch_id", fmt="text")
