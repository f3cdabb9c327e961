"""Near duplicates by circulant MinHash and exact Jaccard verification.

Texts are compared as sets of two-word runs. Two permutations of a circle of
2**32 places give all coordinates of a signature: the first deals the runs
over the circle, the second, turned on by one place per coordinate, ranks
them, and the lowest rank counts. Coordinates are grouped into bands, and texts
that agree on a band are candidates.

Candidates are verified on their full sets before anything is joined up.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbwise.llm.links import linked_texts
from crumbwise.llm.neardup import choose_bands
from crumbwise.llm.text import Words, mix, shingles, text_slices
from crumbwise.sources.tables import table_path
from crumbwise.workspace import cut_lineage

WORDS = 2
PERCENT = 80
RECALL = 0.9999
MAX_COORDINATES = 192
LOWER = np.arange(256)
LOWER[ord("A"):ord("Z") + 1] += 32


def run_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all two-word runs, A to Z in lower case, and the range of each text."""
    return shingles(Words(texts, fold=LOWER), WORDS)


def second_permutation(places: np.ndarray, out: np.ndarray, spare: np.ndarray) -> np.ndarray:
    """Permute the 32-bit circle: every step can be undone, and each bit reaches all others."""
    np.right_shift(places, np.uint32(16), out=spare)
    np.bitwise_xor(places, spare, out=out)
    for factor, shift in ((0x7FEB352D, 15), (0x846CA68B, 16)):
        np.multiply(out, np.uint32(factor), out=out)
        np.right_shift(out, np.uint32(shift), out=spare)
        np.bitwise_xor(out, spare, out=out)
    return out


def signatures(runs: np.ndarray, starts: np.ndarray, coordinates: int) -> np.ndarray:
    """The lowest rank in each text for every turn of the second permutation; one row per coordinate."""
    places = (mix(runs ^ np.uint64(0xA0761D6478BD642F)) >> np.uint64(32)).astype(np.uint32)
    ranks, spare = np.empty_like(places), np.empty_like(places)
    out = np.empty((coordinates, len(starts)), np.uint32)
    for k in range(coordinates):
        np.minimum.reduceat(second_permutation(places, ranks, spare), starts, out=out[k])
        np.add(places, np.uint32(1), out=places)
    return out


def band_hashes(signature: np.ndarray, rows: int) -> np.ndarray:
    """One hash per text (row) and band; the band's number is part of it."""
    bands = len(signature) // rows
    out = np.repeat(np.arange(1, bands + 1, dtype=np.uint64)[:, None], signature.shape[1], 1)
    for k in range(rows):
        out = mix(out + signature[k::rows][:bands])
    return out.T


def sketches(docs: DataFrame, text: str, key: str, bands: int, rows: int) -> DataFrame:
    """``key``, ``digest`` of the text, number of distinct runs, digest ``same`` of their set, and band hashes."""
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, "text"):
            runs, bounds = run_hashes(texts)
            full = np.flatnonzero(np.diff(bounds))
            sets = [np.unique(runs[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            hashes = band_hashes(signatures(runs, bounds[full], bands * rows), rows) if len(full) else np.zeros((0, bands), np.uint64)
            ends = np.zeros(len(texts) + 1, np.int32)
            ends[full + 1] = bands
            yield pa.RecordBatch.from_arrays(
                [batch["key"], batch["digest"], pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.cumsum(ends, dtype=np.int32)), pa.array(hashes.ravel().view(np.int64)))],
                ["key", "digest", "size", "same", "bands"])

    kind = docs.schema[key].dataType.simpleString()
    return _keyed(docs, text, key).mapInArrow(sketched, f"key {kind}, digest binary, size long, same binary, bands array<long>")


def _keyed(docs: DataFrame, text: str, key: str) -> DataFrame:
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.col(key).alias("key"), F.unhex(F.md5(whole.cast("binary"))).alias("digest"), whole.alias("text"))


def run_sets(docs: DataFrame) -> DataFrame:
    """Replace the texts of ``docs`` (node, text) by their sorted distinct runs, packed."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, "text"):
            runs, bounds = run_hashes(texts)
            yield pa.RecordBatch.from_arrays(
                [batch["node"], pa.array([np.unique(runs[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())],
                ["node", "runs"])

    return docs.select("node", "text").mapInArrow(packed, "node long, runs binary")


def near_duplicate_groups(docs: DataFrame, text: str = "text", key: str = "doc_id", percent: int = PERCENT,
                          recall: float = RECALL) -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``kept`` of every row of ``docs``.

    Words are runs without white space, A to Z in lower case. A text's set holds its distinct
    two-word runs, or its one word. Texts whose sets share at least ``percent`` of their union are
    linked; ``component_id`` is the smallest key reachable over links, and ``kept`` says whether it is
    the row's own. Null texts and texts without words have an empty set and no links.
    A null key never names a component unless no row of it has a key. Rows that repeat
    a key stay rows of their own. ``recall`` is the share of links at the limit that the bands find.
    """
    bands, rows = choose_bands(percent / 100, recall, MAX_COORDINATES)
    sketched = cut_lineage(sketches(docs, text, key, bands, rows))
    nodes = cut_lineage(sketched.where("size > 0").groupBy("same").agg(
        F.min("key").alias("first"), F.min(F.struct("key", "digest")).alias("text"), F.any_value("size").alias("size"),
        F.any_value("bands").alias("bands")).withColumn("node", F.monotonically_increasing_id()))

    def runs_of(wanted: DataFrame) -> DataFrame:
        own = wanted.join(nodes, "node").select("node", F.col("text.key").alias("own"), F.col("text.digest").alias("digest"))
        texts = _keyed(docs, text, key).join(own, "digest").where(F.col("key").eqNullSafe(F.col("own")))
        return run_sets(texts.dropDuplicates(["node"]))

    linked, _ = linked_texts(nodes, runs_of, percent)
    roots = nodes.select("node", "same", "first").join(linked, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = roots.join(roots.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("same", "component_id")
    name = F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("key"))
    return sketched.join(named, "same", "left").select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"), name.alias("component_id"), F.col("key").eqNullSafe(name).alias("kept"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat each other nearly word for word, and the one of each group that stays."""
    return near_duplicate_groups(spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text"))
