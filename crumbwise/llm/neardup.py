"""Near-duplicate join: MinHash bands find candidates, full n-gram sets decide.

Texts are compared as sets of five-word runs; two are linked when their
Jaccard similarity reaches the threshold. Equal texts are joined first and
travel on as one. Each distinct text gets MinHash values in bands; the number of bands
and rows follows from the recall wanted at the threshold. A shuffle on band
hashes brings candidates together, and their full sets are compared inside each
bucket. Only verified links join texts into classes, so chance collisions
never chain unrelated texts.

All links of a text lie in its class. To count them, a class of any size is cut
into blocks, and each pair of blocks is one small matrix product somewhere on
the cluster, which returns counts per text, never the pairs themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbwise.llm.links import linked_texts, shared_sizes
from crumbwise.llm.text import Words, extended, mix, shingles, text_slices
from crumbwise.sources.tables import table_path
from crumbwise.workspace import cut_lineage

WORDS = 5
THRESHOLD = 0.8
RECALL = 0.9999
MAX_HASHES = 128
BLOCK = 1024


def choose_bands(threshold: float = THRESHOLD, recall: float = RECALL, most: int = MAX_HASHES) -> tuple[int, int]:
    """Bands and rows per band: the most selective choice that finds ``recall`` of pairs at the threshold."""
    for rows in range(most, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-threshold ** rows)) if threshold < 1 else 1
        if bands * rows <= most:
            return bands, rows
    raise ValueError("no number of bands reaches this recall with so few hashes")


def sketch(texts: pa.Array, bands: int, rows: int) -> pa.Array:
    """Number of five-word runs and one hash per band for each text; no hashes for texts without words."""
    runs, bounds = shingles(Words(texts), WORDS)
    sizes = np.diff(bounds)
    full = np.flatnonzero(sizes)
    out = np.zeros((len(full), bands), np.uint64)
    factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
    for k, factor in enumerate(factors):
        out[:, k // rows] = mix(out[:, k // rows] + np.minimum.reduceat(runs * factor, bounds[full]) if len(full) else 0)
    ends = np.concatenate([[0], np.cumsum((sizes > 0) * bands)]).astype(np.int32)
    hashes = pa.ListArray.from_arrays(pa.array(ends), pa.array(out.ravel().view(np.int64)))
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), hashes], ["size", "bands"])


def run_sets(texts: pa.Array) -> list[bytes]:
    """The sorted distinct five-word runs of each text, packed."""
    runs, bounds = shingles(Words(texts), WORDS)
    return [np.unique(runs[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]


def _mapped(docs: DataFrame, into: str, kind: str, function) -> DataFrame:
    """Replace column ``__text`` by ``function`` of it."""
    rest = docs.drop("__text")

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, "__text"):
            names = [n for n in batch.schema.names if n != "__text"]
            made = function(texts)
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), made if isinstance(made, pa.Array) else pa.array(made)],
                                             [*names, into])

    return docs.select(*rest.columns, "__text").mapInArrow(mapped, extended(rest.schema, f"{into} {kind}"))


def links_in_block(copies: np.ndarray, sets: list[np.ndarray], blocks: np.ndarray, threshold: float) -> np.ndarray:
    """For texts of one block, or of two to compare with each other: the number of documents linked to each."""
    one = np.flatnonzero(blocks == blocks.min())
    other = one if blocks.min() == blocks.max() else np.flatnonzero(blocks == blocks.max())
    shared = shared_sizes([sets[i] for i in one], [sets[i] for i in other])
    sizes = np.array([len(s) for s in sets], np.float32)
    linked = shared >= np.float32(threshold - 1e-6) * (sizes[one][:, None] + sizes[other] - shared)
    links = np.zeros(len(sets), np.int64)
    if one is other:
        np.fill_diagonal(linked, False)
    else:
        links[other] = linked.T @ copies[one]
    links[one] = linked @ copies[other]
    return links


def _digest(text: str) -> Column:
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary")))


def _classes(docs: DataFrame, text: str, key: str, threshold: float, recall: float) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Key and ``tag`` of every row, each distinct text with the ``root`` of its class, and the sets of all candidates.

    Texts are told apart by their digest and classes by their root; keys may
    be null or repeated, and only name the results.
    """
    bands, rows = choose_bands(threshold, recall)
    own = docs.select(F.col(key).alias("key"), _digest(text).alias("tag"), F.coalesce(F.col(text), F.lit("")).alias("__text"))
    sketched = cut_lineage(_mapped(own, "sketch", "struct<size: bigint, bands: array<bigint>>", lambda t: sketch(t, bands, rows)))
    texts = cut_lineage(sketched.groupBy("tag").agg(F.min("key").alias("first"), F.count("*").alias("copies"),
                                                    F.any_value("sketch").alias("sketch"))
                        .select("tag", "first", "copies", "sketch.*", F.monotonically_increasing_id().alias("node")))

    def runs_of(wanted: DataFrame) -> DataFrame:
        named = wanted.join(texts, "node").select("node", "tag", "first")
        rows = own.join(named, "tag").where(F.col("key").eqNullSafe(F.col("first"))).select("node", "__text")
        return _mapped(rows.dropDuplicates(["node"]), "runs", "binary", run_sets)

    linked, sets = linked_texts(texts, runs_of, 100 * threshold)
    classed = texts.select("node", "tag", "first", "copies").join(linked, "node", "left")
    return sketched.select("key", "tag"), cut_lineage(classed.withColumn("root", F.coalesce("root", "node"))), sets


def _links(classed: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """``links`` to documents with other texts for each ``node`` of a class with several texts."""
    sizes = classed.groupBy("root").agg(F.count("*").alias("texts")).where("texts > 1").select(
        "root", F.ceil(F.col("texts") / BLOCK).cast("long").alias("blocks"))
    place = ["root", "low", "high"]
    pairs = (classed.join(sizes, "root").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("root", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "copies", "block"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns)))
        nodes, links = [], []
        for _, group in groupby(rows, key=lambda r: r[:3]):
            _, _, _, node, copies, block, runs = zip(*group)
            nodes.extend(node)
            links.extend(links_in_block(np.array(copies, np.int64), [np.frombuffer(r, np.uint64) for r in runs],
                                        np.array(block), threshold).tolist())
            if len(nodes) >= 10000:
                yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(links, pa.int64())], ["node", "links"])
                nodes, links = [], []
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(links, pa.int64())], ["node", "links"])

    found = (pairs.join(sets, "node").select(*place, "node", "copies", "block", "runs")
             .repartition(*place).sortWithinPartitions(*place).mapInArrow(counted, "node long, links long"))
    return found.groupBy("node").agg(F.sum("links").alias("links"))


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", threshold: float = THRESHOLD,
                    recall: float = RECALL) -> DataFrame:
    """``key``, ``tag``, ``class_id`` and ``n_links`` of every row of ``docs``.

    ``class_id`` is the smallest key among all rows linked to a row, directly
    or through others, and null if none of them has a key; ``n_links`` counts
    the other rows similar to it, equal ones included. ``tag`` is a digest of
    the text. Null texts count as empty. Texts shorter than five words are
    compared as one run; texts without words are linked to equal ones only.
    """
    rows, classed, sets = _classes(docs, text, key, threshold, recall)
    names = classed.groupBy("root").agg(F.min("first").alias("class_id"))
    named = classed.join(names, "root").join(_links(classed, sets, threshold), "node", "left")
    links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    return rows.join(named, "tag").select(F.col("key").alias(key), "tag", "class_id", links.alias("n_links"))


def one_of_each(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Keep one document of each class of near duplicates, that of the smallest key; same columns.

    Documents without a key are kept where no near duplicate has one.
    """
    _, classed, _ = _classes(docs, text, key, THRESHOLD, RECALL)
    best = F.min(F.struct(F.col("first").isNull(), "first", "tag")).alias("best")
    kept = classed.groupBy("root").agg(best).select(F.col("best.first").alias("__key"), F.col("best.tag").alias("__own"))
    return (docs.withColumn("__tag", _digest(text))
            .join(kept, F.col(key).eqNullSafe(F.col("__key")) & (F.col("__tag") == F.col("__own")))
            .dropDuplicates(["__tag"]).select(*docs.columns))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents say nearly the same: a class and the number of near duplicates for each."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return near_duplicates(docs).drop("tag")
