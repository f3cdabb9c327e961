"""Harmonic packing of tokenized documents into fixed-size training sequences.

A piece of a document belongs to the reciprocal class k when k pieces of its
length, but not k + 1, fit a sequence. Every sequence of class k takes
exactly k pieces, so it fills without looking at lengths, other classes or
other workers. A document that would leave much of its class unused is cut:
the part that fills the next class exactly goes there, and the rest follows.

Workers are hash buckets of documents. Pieces that do not complete a sequence
of their worker meet those of other workers in rounds, each with fewer
buckets than the last; what remains after the last round is at most one
incomplete sequence per class, and those few pieces are packed first-fit.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crumbwise.llm.text import WordTable, text_slices
from crumbwise.sources.tables import table_path
from crumbwise.workspace import cut_lineage

CAPACITY = 4096
END_ID = 2
VOCABULARY = "word_bpe_49k.json"
# Words of letters that are encoded as one text.
TOGETHER = 256
PIECES = "start long, length long, ids_crc32 long, doc_tokens long"

_loaded: dict[str, WordEncoder] = {}


def piece_lengths(tokens: int, capacity: int = CAPACITY, slack: float = 0.02) -> list[int]:
    """Cut a document's token count into pieces that waste at most about ``slack`` of it.

    Whole sequences come off first. The rest stays in one piece if its class
    leaves it little unused room, else it gives up the largest part that
    fills a class exactly.
    """
    out, room = [], slack * tokens
    while tokens > 0:
        if tokens >= capacity:
            piece = capacity
        else:
            k = capacity // tokens
            piece = tokens if capacity / k - tokens <= max(room, 8) else capacity // (k + 1)
        out.append(piece)
        tokens -= piece
    return out


class WordEncoder:
    """Ids of texts by a tokenizer file whose tokens know word ends: it drops white space and never joins across it."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.table = WordTable(self.encode)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, and how many each has."""
        batch = getattr(self.tokenizer, "encode_batch_fast", self.tokenizer.encode_batch)
        # Letters alone are one word for the tokenizer, so many go in one text and part at their word ends.
        plain = np.array([word.lower().isalpha() for word in words], bool)
        letters = [word for word, alone in zip(words, plain) if alone]
        runs = [" ".join(letters[k:k + TOGETHER]) for k in range(0, len(letters), TOGETHER)]
        ids = np.array([i for coded in batch(runs, add_special_tokens=False) for i in coded.ids], "<u4")
        ends = np.flatnonzero(self.last[ids]) + 1
        if len(ends) != len(letters):
            plain[:], ids, ends = False, ids[:0], ends[:0]
        others = [coded.ids for coded in batch([w for w, alone in zip(words, plain) if not alone], add_special_tokens=False)]
        sizes = np.empty(len(words), np.int64)
        sizes[plain], sizes[~plain] = np.diff(ends, prepend=0), [len(i) for i in others]
        out, of_plain = np.empty(sizes.sum(), "<u4"), np.repeat(plain, sizes)
        out[of_plain], out[~of_plain] = ids, [i for own in others for i in own]
        return out, sizes

    def texts(self, texts: pa.Array) -> list[np.ndarray]:
        words, ids, written = self.table.ids(texts)
        edges = written[words.bounds]
        return [ids[a:b] for a, b in zip(edges[:-1], edges[1:])]


def word_encoder(path: str) -> WordEncoder:
    if path not in _loaded:
        _loaded[path] = WordEncoder(path)
    return _loaded[path]


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, key: str = "doc_id",
                  text: str = "text", with_ids: bool = False) -> DataFrame:
    """Tokenize every whole text, end it with the end id and cut it into pieces.

    One row per piece: the key, where the piece starts in the document's ids,
    its length, a checksum of its ids and the document's token count, and
    the ``token_ids`` themselves if asked for. Null and empty texts give one
    piece, the end id. Repeated rows each give their own pieces.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = word_encoder(tokenizer)
        for batch, texts in text_slices(batches, "text"):
            rows, columns, whole = [], ([], [], [], []), []
            for row, ids in enumerate(own.texts(texts)):
                data, at = ids.astype("<u4").tobytes() + END_ID.to_bytes(4, "little"), 0
                whole.append(data)
                for length in piece_lengths(len(data) // 4, capacity):
                    rows.append(row)
                    for column, value in zip(columns, (at, length, zlib.crc32(data[4 * at:4 * (at + length)]),
                                                       len(data) // 4)):
                        column.append(value)
                    at += length
            made = [batch.column("key").take(pa.array(rows, pa.int64())), *(pa.array(c, pa.int64()) for c in columns)]
            if with_ids:
                # A document's pieces follow each other, so their lengths cut all ids in a row.
                ids = pa.array(np.frombuffer(b"".join(whole), "<i4"))
                made.append(pa.ListArray.from_arrays(pa.array(np.cumsum([0, *columns[1]]), pa.int32()), ids))
            yield pa.RecordBatch.from_arrays(made, ["key", "start", "length", "ids_crc32", "doc_tokens", "token_ids"][:len(made)])

    kind = docs.schema[key].dataType.simpleString()
    ids = ", token_ids array<int>" if with_ids else ""
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(pieces, f"key {kind}, {PIECES}{ids}").withColumnRenamed("key", key))


def first_fit(lengths: pd.Series, capacity: int) -> tuple[list[int], list[int]]:
    """Sequence number and offset of each piece, longest first into the first sequence with room."""
    used: list[int] = []
    place = {}
    for i in lengths.sort_values(ascending=False, kind="stable").index:
        n = int(lengths[i])
        at = next((b for b, u in enumerate(used) if u + n <= capacity), len(used))
        if at == len(used):
            used.append(0)
        place[i] = at, used[at]
        used[at] += n
    return [place[i][0] for i in lengths.index], [place[i][1] for i in lengths.index]


def _sequence_id(level: int):
    """A number of its own for every (level, class, bucket, fill): 13, 20 and 27 bits for the last three."""
    return (((F.lit(level).cast("long") * 8192 + F.col("class")) * (1 << 20) + F.col("bucket")) * (1 << 27)
            + F.col("fill"))


def pack(pieces: DataFrame, capacity: int = CAPACITY, key: str = "doc_id", workers: int | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece; offsets leave no gap.

    ``workers`` defaults to the session's number of shuffle partitions.
    """
    spark = pieces.sparkSession
    workers = workers or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["length", key, "start", "ids_crc32", "doc_tokens"]
    left = pieces.withColumn("class", F.floor(F.lit(capacity) / F.col("length")).cast("long"))
    left, done, level = cut_lineage(left), None, 0
    while True:
        # Fill every class of every worker; complete sequences leave the rounds.
        bucket = F.pmod(F.xxhash64(*order), F.lit(workers))
        own = Window.partitionBy("class", "bucket")
        run = own.orderBy(*order)
        placed = (left.withColumn("bucket", bucket)
                  .withColumn("n", F.row_number().over(run) - 1)
                  .withColumn("fill", F.floor(F.col("n") / F.col("class")))
                  .withColumn("full", F.col("fill") < F.floor(F.count("*").over(own) / F.col("class")))
                  .withColumn("offset", F.sum("length").over(
                      Window.partitionBy("class", "bucket", "fill").orderBy("n")) - F.col("length")))
        placed = cut_lineage(placed)
        full = placed.where("full").select(*pieces.columns, _sequence_id(level).alias("sequence_id"), "offset")
        done = full if done is None else done.unionByName(full)
        left = placed.where(~F.col("full")).select(*pieces.columns, "class")
        if workers == 1:
            break
        workers, level = workers // 16 or 1, level + 1

    def finish(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(order).reset_index(drop=True)
        rows["sequence_id"], rows["offset"] = first_fit(rows["length"], capacity)
        rows["sequence_id"] -= len(rows)
        return rows.drop(columns="class")

    # Fewer than k pieces of each class k are left, whatever the input.
    rest = left.groupBy().applyInPandas(finish, done.schema)
    return done.unionByName(rest)


def packed_tokens(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All documents cut and packed, each piece with its ``token_ids``: what a training job reads.

    Only the pieces' sizes take part in the packing; their ids join the finished places once.
    """
    pieces = cut_lineage(cut_documents(docs, tokenizer, capacity, key, text, with_ids=True)
                         .withColumn("__piece", F.monotonically_increasing_id()))
    places = pack(pieces.drop("token_ids"), capacity, key)
    return places.join(pieces.select("__piece", "token_ids"), "__piece").drop("__piece")


def sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence: its ``token_ids`` in order, not padded; a sequence is bounded by its capacity."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["token_ids"])).alias("token_ids"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where does every token of the corpus go: all documents packed into sequences of 4096 tokens."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return pack(cut_documents(docs, os.path.join(folder, VOCABULARY)))
