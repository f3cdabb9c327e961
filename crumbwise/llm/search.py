"""Ranked lexical search of all documents for a set of stated items.

A document matters to the ranking only through how often it holds each word of
the items and through its length figure ``m``. Documents are therefore cut down
to the items' vocabulary, and those with the same counts and the same ``m``
form one class: a hash brings them together, the whole counts decide. Each
class is scored once against all items and stands for its members, which
follow each other by ascending key.

Words are compared by 64-bit hashes. Items are taken in blocks of bounded
size, each against all documents, so the items may outgrow one worker's memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crumbwise.llm.text import Words, text_slices
from crumbwise.sources.tables import table_path
from crumbwise.workspace import cut_lineage

TOP = 50
# Distinct (item, word) pairs taken against the documents at once.
BLOCK_PAIRS = 500_000
# Cells of the working matrices of one scoring step, and classes scored in it.
CELLS, CLASSES = 1 << 22, 512
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
LOWER = np.arange(256)
LOWER[ord("A"):ord("Z") + 1] += 32
COUNTS = np.dtype([("word", "<u4"), ("times", "<u4")])


def _words(texts: pa.Array) -> Words:
    return Words(texts, SEPARATORS, LOWER)


def item_words(items: DataFrame, text: str, item: str) -> DataFrame:
    """The distinct words, as hashes, of each item; rows that share an id are one item."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, "text"):
            words = _words(texts)
            of = pa.array(np.repeat(np.arange(len(texts)), np.diff(words.bounds)))
            yield pa.RecordBatch.from_arrays([batch["item"].take(of), pa.array(words.hashes.view(np.int64))], ["item", "word"])

    kind = items.schema[item].dataType.simpleString()
    return items.select(F.col(item).alias("item"), F.col(text).alias("text")).mapInArrow(
        hashed, f"item {kind}, word long").distinct()


@dataclass
class Block:
    """Items by number, their sorted vocabulary, and which item holds which word of it."""

    items: list
    vocabulary: np.ndarray
    pair_word: np.ndarray
    pair_item: np.ndarray

    @classmethod
    def of(cls, pairs: list) -> Block:
        items = sorted({p.item for p in pairs}, key=lambda i: (i is None, i))
        number = {item: k for k, item in enumerate(items)}
        vocabulary, word = np.unique(np.array([p.word for p in pairs], np.int64).view(np.uint64), return_inverse=True)
        return cls(items, vocabulary, word, np.array([number[p.item] for p in pairs]))


def count_vectors(docs: DataFrame, vocabulary: np.ndarray, text: str, key: str) -> DataFrame:
    """``doc``, its number of words ``n`` and its counts of vocabulary words, packed; null counts if it has none."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, "text"):
            words = _words(texts)
            sizes = np.diff(words.bounds)
            at = np.searchsorted(vocabulary, words.hashes)
            at[at == len(vocabulary)] = 0
            known = vocabulary[at] == words.hashes
            cells, times = np.unique((np.repeat(np.arange(len(texts)), sizes) * len(vocabulary) + at)[known], return_counts=True)
            packed = np.empty(len(cells), COUNTS)
            packed["word"], packed["times"] = cells % len(vocabulary), times
            edges = np.searchsorted(cells, np.arange(len(texts) + 1) * len(vocabulary))
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], pa.array(sizes, pa.int64()),
                 pa.array([packed[a:b].tobytes() if b > a else None for a, b in zip(edges[:-1], edges[1:])], pa.binary())],
                ["doc", "n", "counts"])

    return docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")).mapInArrow(
        counted, "doc long, n long, counts binary")


def document_frequencies(vectors: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each word of a vocabulary of ``size``."""
    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size, np.int64)
        for batch in batches:
            held += np.bincount(np.frombuffer(b"".join(batch["counts"].to_pylist()), COUNTS)["word"], minlength=size)
        words = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(held[words])], ["word", "docs"])

    out = np.zeros(size, np.int64)
    for row in (vectors.where("counts is not null").select("counts").mapInArrow(added, "word long, docs long")
                .groupBy("word").agg(F.sum("docs").alias("docs")).collect()):
        out[row.word] = row.docs
    return out


def class_scores(counts: list[bytes], m: np.ndarray, weights: np.ndarray, block: Block) -> np.ndarray:
    """Exact score of every class (row) for every item (column) of the block."""
    sets = [np.frombuffer(c, COUNTS) for c in counts]
    flat, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    times = flat["times"].astype(np.int64)
    part = weights[flat["word"]] * (1_000_000_000 * times // (1000 * times + 20 * m[row]))
    present, place = np.unique(flat["word"], return_inverse=True)
    at = np.minimum(np.searchsorted(present, block.pair_word), len(present) - 1)
    held = present[at] == block.pair_word
    at, item = at[held], block.pair_item[held]
    out = np.zeros((len(sets), len(block.items)), np.int64)
    width = max(1, CELLS // max(CLASSES, len(block.items)))
    for first in range(0, len(present), width):
        # Sums of up to ``width`` parts stay below 2**53, where doubles are exact.
        mine, theirs = np.zeros((len(sets), width)), np.zeros((width, len(block.items)))
        here, there = (place >= first) & (place < first + width), (at >= first) & (at < first + width)
        mine[row[here], place[here] - first] = part[here]
        theirs[at[there] - first, item[there]] = 1
        out += (mine @ theirs).astype(np.int64)
    return out


def best_classes(classes: DataFrame, weights: np.ndarray, block: Block, top: int) -> DataFrame:
    """``item`` number, ``score`` and ``members`` of the best classes for each item that each task saw.

    Of classes with equal scores those with the smaller first member count as
    better; a document of any other class has ``top`` documents before it.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, members, least = np.zeros((0, 4), np.int64), None, np.ones(len(block.items), np.int64)
        for batch in (b.slice(k, CLASSES) for b in batches for k in range(0, b.num_rows, CLASSES)):
            scores = class_scores(batch["counts"].to_pylist(), batch["m"].to_numpy(), weights, block)
            row, item = np.nonzero(scores >= least)
            held = 0 if members is None else len(members)
            found = np.stack([item, -scores[row, item], batch["first"].to_numpy()[row], held + row], 1)
            best = np.concatenate([best, found])
            best = best[np.lexsort((best[:, 2], best[:, 1], best[:, 0]))]
            starts = np.searchsorted(best[:, 0], np.arange(len(block.items) + 1))
            best = best[np.arange(len(best)) - starts[best[:, 0]] < top]
            starts = np.searchsorted(best[:, 0], np.arange(len(block.items) + 1))
            full = np.diff(starts) == top
            least[full] = -best[starts[1:][full] - 1, 1]
            own = batch["members"] if members is None else pa.concat_arrays([members, batch["members"]])
            used, best[:, 3] = np.unique(best[:, 3], return_inverse=True)
            members = own.take(pa.array(used))
        if len(best):
            yield pa.RecordBatch.from_arrays([pa.array(best[:, 0]), pa.array(-best[:, 1]), members.take(pa.array(best[:, 3]))],
                                             ["item", "score", "members"])

    return classes.mapInArrow(scored, "item long, score long, members array<struct<place:int,doc:long>>")


def rank_documents(docs: DataFrame, items: DataFrame, text: str = "text", key: str = "doc_id", item_text: str = "text",
                   item: str = "item_id", top: int = TOP) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for each item: item, rank, key and score.

    With N documents that have words, L words in all of them, and df documents
    that hold a word, the word weighs floor(1000 ln((2N+2) / (2df+1))). A document of n words has
    m = 50 + 50nN div L and scores weight * (10**9 tf div (1000 tf + 20m)) for each
    distinct word of the item that it holds tf times. Words are runs of ASCII letters, digits and
    all characters beyond ASCII; only A to Z are folded.

    Keys are whole numbers. Equal scores rank by ascending key, nulls last; rows that
    repeat a key rank as documents of their own. Null texts have no words. Items
    without a match, and empty tables, give no rows.
    """
    spark = docs.sparkSession
    pairs = cut_lineage(item_words(items, item_text, item))
    blocks = math.ceil(pairs.count() / BLOCK_PAIRS)
    ids = f"number long, `{item}` {items.schema[item].dataType.simpleString()}"
    out = spark.createDataFrame([], f"`{item}` {items.schema[item].dataType.simpleString()}, rank int, `{key}` long, score long")
    for k in range(blocks):
        mine = pairs.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == k).collect()
        if not mine:
            continue
        block = Block.of(mine)
        vectors = cut_lineage(count_vectors(docs, block.vocabulary, text, key))
        n_docs, n_words = vectors.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        if not n_words:
            break
        df = document_frequencies(vectors, len(block.vocabulary))
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in df.tolist()], np.int64)
        m = F.expr(f"50 + cast(50 * n as decimal(20, 0)) * {n_docs} div {n_words}").cast("long")
        alike = ["hash", "counts", "m"]
        ranked = (vectors.where("counts is not null").withColumn("m", m).withColumn("hash", F.xxhash64("counts", "m"))
                  .withColumn("place", F.row_number().over(Window.partitionBy(*alike).orderBy(F.asc_nulls_last("doc"))))
                  .where(F.col("place") <= top))
        classes = ranked.groupBy(*alike).agg(
            F.coalesce(F.min("doc"), F.lit((1 << 63) - 1)).alias("first"), F.sort_array(F.collect_list(F.struct("place", "doc"))).alias("members"))
        found = best_classes(classes.select("counts", "m", "first", "members"), weights, block, top)
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
        rows = (found.select("item", "score", F.explode("members.doc").alias("doc"))
                .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
        names = spark.createDataFrame(list(enumerate(block.items)), ids)
        out = out.unionByName(rows.join(F.broadcast(names), F.col("item") == F.col("number")).select(
            item, "rank", F.col("doc").alias(key), "score"))
    return out


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents come closest to each benchmark item: the 50 best by shared words."""
    docs, items = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "benchmark"))
    return rank_documents(docs.select("doc_id", "text"), items)
