"""Links between similar sets: candidates that share a bucket are verified before anything is joined up.

First each text meets the smallest text of every bucket it shares; a leader's
texts stream past it, so a group of any size takes little memory. What is left
apart in a bucket is then compared with the rest of that bucket, in blocks bounded by
the size of the sets. No link between different texts of a bucket is lost, and
texts that merely share a bucket by chance never connect others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crumbwise.workspace import cut_lineage

# Texts that one copy of a leader meets; runs that one block of sets may hold, and how many runs each text counts for besides its own.
FOLLOWERS = 4096
BLOCK_RUNS, TEXT_RUNS = 1 << 21, 1 << 10
# Common runs that one matrix product covers.
COLUMNS = 4096


def components(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest node linked to it, directly or not, for all nodes of ``edges`` (a, b).

    Every round hangs each node's neighbours onto the smallest of them, first
    the larger ones, then the smaller ones, until nothing moves. Minima are
    aggregated before they are joined back, so a node of very many links is
    never gathered in one place.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges, before = cut_lineage(edges), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
        edges = cut_lineage(smaller.select("e.*").where("a > b").distinct())


def shared_sizes(rows: list[np.ndarray], columns: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every row set with every column set."""
    def coded(sets):
        flat = np.concatenate(sets)
        return flat, np.repeat(np.arange(len(sets)), [len(s) for s in sets])

    (a, of_a), (b, of_b) = coded(rows), coded(columns)
    common = np.intersect1d(a, b)
    out = np.zeros((len(rows), len(columns)), np.float32)
    at_a, at_b = np.searchsorted(common, a), np.searchsorted(common, b)
    in_a = at_a < len(common)
    in_a[in_a] = common[at_a[in_a]] == a[in_a]
    in_b = at_b < len(common)
    in_b[in_b] = common[at_b[in_b]] == b[in_b]
    at_a, of_a, at_b, of_b = at_a[in_a], of_a[in_a], at_b[in_b], of_b[in_b]
    for first in range(0, len(common), COLUMNS):
        width = min(COLUMNS, len(common) - first)
        parts = []
        for at, of, n in ((at_a, of_a, len(rows)), (at_b, of_b, len(columns))):
            here = (at >= first) & (at < first + width)
            parts.append(np.zeros((n, width), np.float32))
            parts[-1][of[here], at[here] - first] = 1
        out += parts[0] @ parts[1].T
    return out


def similar(one: np.ndarray, other: np.ndarray, percent: float) -> bool:
    """Whether two sets of runs share at least ``percent`` of their union."""
    if 100 * min(len(one), len(other)) < percent * max(len(one), len(other)):
        return False
    shared = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * shared >= percent * (len(one) + len(other) - shared)


def verified_followers(pairs: DataFrame, sets: DataFrame, percent: float) -> DataFrame:
    """Those ``pairs`` (leader, node) whose sets are similar, as edges (a, b).

    Each leader's set is sent once for every ``FOLLOWERS`` texts it meets.
    """
    shares = pairs.groupBy("leader").agg(F.ceil(F.count("*") / FOLLOWERS).cast("int").alias("shares"))
    leaders = shares.select("leader", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"),
                            F.col("leader").alias("node"), F.lit(0).alias("turn"))
    followers = pairs.join(shares, "leader").select(
        "leader", F.pmod(F.xxhash64("node"), F.col("shares")).cast("int").alias("share"), "node", F.lit(1).alias("turn"))
    rows = (leaders.unionByName(followers).join(sets, "node").select("leader", "share", "turn", "node", "runs")
            .repartition("leader", "share").sortWithinPartitions("leader", "share", "turn"))

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader = None
        for batch in batches:
            found = []
            for first, turn, node, runs in zip(*(batch[c].to_pylist() for c in ("leader", "turn", "node", "runs"))):
                own = np.frombuffer(runs, np.uint64)
                if turn == 0:
                    leader = own
                elif similar(leader, own, percent):
                    found.append((first, node))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else ([], []))], ["a", "b"])

    return rows.mapInArrow(met, "a long, b long")


def linked_in_block(nodes: np.ndarray, sets: list[np.ndarray], blocks: np.ndarray, percent: float) -> np.ndarray:
    """For texts of one block, or of two to compare with each other: the smallest node linked to each."""
    one = np.flatnonzero(blocks == blocks.min())
    other = one if blocks.min() == blocks.max() else np.flatnonzero(blocks == blocks.max())
    shared = shared_sizes([sets[i] for i in one], [sets[i] for i in other]).astype(np.int64)
    sizes = np.array([len(s) for s in sets])
    linked = 100 * shared >= percent * (sizes[one][:, None] + sizes[other] - shared)
    root, none = nodes.copy(), np.iinfo(np.int64).max
    while True:
        before = root.copy()
        root[one] = np.minimum(root[one], np.where(linked, root[other], none).min(1))
        root[other] = np.minimum(root[other], np.where(linked, root[one][:, None], none).min(0))
        if (root == before).all():
            return root


def verified_rest(members: DataFrame, sets: DataFrame, percent: float) -> DataFrame:
    """Edges (a, b) between texts of a bucket that are not connected yet.

    ``members`` holds node, hash, size and the ``root`` it is connected to so far.
    Texts of a bucket's largest connected part need no comparison with
    each other, only with the rest. Buckets with the same texts are compared once.
    """
    parts = members.groupBy("hash", "root").agg(F.sum(F.col("size") + TEXT_RUNS).alias("size"), F.count("*").alias("texts"),
                                                F.bit_xor(F.xxhash64("node")).alias("mark"), F.sum(F.shiftright(F.xxhash64("node"), 36)).alias("sum"))
    open_buckets = (parts.groupBy("hash").agg(
        F.count("*").alias("parts"), F.sum("size").alias("all"), F.max("size").alias("most"), F.max_by("root", "size").alias("main"),
        F.bit_xor("mark").alias("mark"), F.sum("sum").alias("sum"), F.sum("texts").alias("texts")).where("parts > 1")
        .groupBy("mark", "sum", "texts").agg(F.min_by(F.struct("hash", "all", "most", "main"), "hash").alias("b")).select("b.*"))
    # One block where all sets fit it. Else the rest fills the first blocks, which meet all others.
    few = F.col("all") <= BLOCK_RUNS
    rest = F.when(few, 1).otherwise(F.ceil((F.col("all") - F.col("most")) / BLOCK_RUNS)).cast("int")
    main = F.when(few, 0).otherwise(F.ceil(F.col("most") / BLOCK_RUNS)).cast("int")
    dealt = members.join(open_buckets.withColumn("rest", rest).withColumn("mains", main), "hash")
    spread = F.xxhash64("node")
    in_main = (F.col("mains") > 0) & (F.col("root") == F.col("main"))
    block = F.when(in_main, F.col("rest") + F.pmod(spread, F.greatest("mains", F.lit(1)))).otherwise(F.pmod(spread, F.col("rest"))).cast("int")
    last = F.when(in_main, F.col("rest")).otherwise(F.col("rest") + F.col("mains")) - 1
    placed = (dealt.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), last)))
              .select("hash", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node"))
    place = ["hash", "low", "high"]
    rows = (placed.join(sets, "node").select(*place, "block", "node", "runs")
            .repartition(*place).sortWithinPartitions(*place))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns)))
        found = [np.zeros((0, 2), np.int64)]
        for _, group in groupby(rows, key=lambda r: r[:3]):
            _, _, _, block, node, runs = zip(*group)
            nodes = np.array(node, np.int64)
            root = linked_in_block(nodes, [np.frombuffer(r, np.uint64) for r in runs], np.array(block), percent)
            found.append(np.stack([nodes, root], 1)[root != nodes])
            if len(found) > 1000:
                found = [np.concatenate(found)]
        a, b = np.concatenate(found).T
        yield pa.RecordBatch.from_arrays([pa.array(a.copy()), pa.array(b.copy())], ["a", "b"])

    return rows.mapInArrow(compared, "a long, b long")


def linked_texts(texts: DataFrame, runs_of: Callable[[DataFrame], DataFrame], percent: float) -> tuple[DataFrame, DataFrame]:
    """``node`` and ``root`` of all texts linked to others, directly or not, and the sets of all candidates.

    ``texts`` holds node, size and the ``bands`` hashes of each distinct text;
    ``runs_of`` turns a table of nodes into their sets (node, runs). Texts are
    linked when their sets share at least ``percent`` of their union.
    """
    dealt = texts.select("node", "size", F.explode("bands").alias("hash"))
    leaders = dealt.groupBy("hash").agg(F.min("node").alias("leader"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = cut_lineage(dealt.join(leaders, "hash").where("node != leader"))
    pairs = cut_lineage(members.select("leader", "node").distinct())
    sets = cut_lineage(runs_of(pairs.select(F.explode(F.array("leader", "node")).alias("node")).distinct()))

    links = cut_lineage(verified_followers(pairs, sets, percent))
    grouped = members.join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    links = links.unionByName(verified_rest(grouped.select("node", "size", "hash", "root"), sets, percent))
    return components(links), sets
