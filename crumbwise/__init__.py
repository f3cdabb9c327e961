"""Transit telemetry on Spark.

Ingests bus GPS breadcrumbs and stop events, checks them against ordered
data-quality rules, derives timestamps and speeds along each trip, fills gaps,
maintains the trip, breadcrumb and stop-event tables, and exports archives and
map-ready GeoJSON. The same DataFrame functions serve batch jobs and
Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
