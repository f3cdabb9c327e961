"""Byte-level BPE encoding by backtracking, and decoding through an offset table.

An automaton over the vocabulary finds the longest token at each place of a
word. The encoder takes it if it is compatible with the token before, that
is, if merging the bytes of both would leave exactly these two; else it tries the
next shorter token, and steps back where none fits. The result equals merging
pair by pair, and each place of a word is given up at most once, so time stays
linear even for very long words.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from hashlib import sha256

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbwise.llm.text import WordTable, extended, text_slices
from crumbwise.sources.tables import table_path

VOCABULARY = "byte_bpe_50k.json"
# How the vocabulary's texts are split into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SPACE_RUN = re.compile(r"\s ")
# Words and compatible pairs that a worker process remembers, and the longest word among them.
REMEMBERED, LONGEST = 250_000, 64
DECODED_AT_ONCE = 1 << 20


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files, mapped back to the byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Codec:
    """Vocabulary, merges and special tokens of a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        alphabet = byte_alphabet()
        plain = {t: bytes(alphabet[c] for c in t).decode("latin-1") for t in spec["model"]["vocab"]
                 if all(c in alphabet for c in t)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = {plain[t]: i for t, i in spec["model"]["vocab"].items() if t in plain and t not in self.special}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        texts = {i: t.encode("latin-1") for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.offsets = np.zeros(max(texts) + 2, np.int64)
        self.offsets[1:] = np.cumsum([len(texts.get(i, b"")) for i in range(max(texts) + 1)])
        self.data = np.frombuffer(b"".join(texts.get(i, b"") for i in range(max(texts) + 1)), np.uint8)
        # Rank of the merge of two tokens, and for each token its parts and the rank that makes it.
        self.merges: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = (plain[t] for t in (merge.split(" ") if isinstance(merge, str) else merge))
            pair = self.ids[left], self.ids[right]
            self.merges[pair] = rank
            self.parts[self.ids[left + right]] = *pair, rank
        self.lengths = {i: len(t) for t, i in self.ids.items()}
        self.shorter = {i: next((self.ids[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in self.ids), -1)
                        for t, i in self.ids.items()}
        self.matches = ahocorasick.Automaton()
        for t, i in self.ids.items():
            self.matches.add_word(t, (i, len(t)))
        self.matches.make_automaton()
        self.pairs: dict[tuple[int, int], bool] = {}
        self.words: dict[str, bytes] = {}
        # What follows a single space, up to the next, with that space.
        self.chunks = WordTable(self._chunks, b" ")

    def compatible(self, left: int, right: int) -> bool:
        """Whether ``left`` then ``right`` survive merging; kept in the pair table.

        Undoes merges from the latest on. If the pieces that touch at a
        moment have a merge that comes before the one just undone, it would
        have joined them; on equal ranks the merge further left comes first.
        """
        a, b, before, ok = left, right, float("inf"), True
        while True:
            if self.merges.get((a, b), float("inf")) < before:
                ok = False
                break
            made_a, made_b = self.parts.get(a), self.parts.get(b)
            if made_a is None and made_b is None:
                break
            if made_b is None or (made_a is not None and made_a[2] > made_b[2]):
                a, before = made_a[1], made_a[2]
            else:
                b, before = made_b[0], made_b[2] + 0.5
        if len(self.pairs) > REMEMBERED:
            self.pairs.clear()
        self.pairs[left, right] = ok
        return ok

    def encode_word(self, word: str) -> list[int]:
        """Ids of a word given as one character per byte."""
        whole = self.ids.get(word)
        if whole is not None:
            return [whole]
        longest = [0] * len(word)
        for end, (token, length) in self.matches.iter(word):
            longest[end - length + 1] = token
        pairs, lengths, shorter = self.pairs, self.lengths, self.shorter
        out: list[int] = []
        dead: set[int] = set()
        at, token, before, end = 0, longest[0], -1, len(word)
        while at < end:
            while token >= 0:
                if at + lengths[token] not in dead:
                    fits = before < 0 or pairs.get((before, token))
                    if fits or (fits is None and self.compatible(before, token)):
                        break
                token = shorter[token]
            if token >= 0:
                out.append(token)
                at += lengths[token]
                before, token = token, longest[at] if at < end else -1
            else:
                dead.add(at)
                token = out.pop()
                at -= lengths[token]
                before = out[-1] if out else -1
        return out

    def _words(self, text: str) -> bytes:
        """Ids, packed, of a text that is split into words first."""
        out = []
        for word in WORDS.findall(text):
            ids = self.words.get(word)
            if ids is None:
                ids = array("i", self.encode_word(word if word.isascii() else word.encode("utf-8", "replace").decode("latin-1"))).tobytes()
                if len(word) <= LONGEST:
                    if len(self.words) > REMEMBERED:
                        self.words.clear()
                    self.words[word] = ids
            out.append(ids)
        return b"".join(out)

    def _chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [self._words(" " + chunk) for chunk in chunks]
        return np.frombuffer(b"".join(ids), "<u4"), np.array([len(i) // 4 for i in ids], np.int64)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as packed 32-bit numbers."""
        if self.specials and any(t in text for t in self.special):
            return b"".join(self.special[t].to_bytes(4, "little") if t in self.special else self._words(t)
                            for t in self.specials.split(text) if t)
        return self._words(text)

    def encode_texts(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text.

        Words never reach over a single space, so most texts are the sum of the chunks between
        spaces, and each distinct chunk is encoded once.
        """
        words, ids, written = self.chunks.ids(texts)
        out = []
        for text, first, last in zip(texts.to_pylist(), words.bounds[:-1], words.bounds[1:]):
            if SPACE_RUN.search(text) or (self.specials and any(t in text for t in self.special)):
                out.append(np.frombuffer(self.encode(text), "<u4"))
                continue
            # The first chunk has no space before it, and a last space has no chunk behind it.
            head = text.partition(" ")[0]
            parts = [self._words(head), ids[written[first + bool(head)]:written[last]].tobytes(), self._words(" " if text.endswith(" ") else "")]
            out.append(np.frombuffer(b"".join(parts), "<u4"))
        return out

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """Texts of consecutive runs of ids, each up to the next of ``ends``."""
        texts, begin, k = [], 0, 0
        while k < len(ends):
            to = max(k + 1, int(np.searchsorted(ends, begin + DECODED_AT_ONCE, "right")))
            some = ids[begin:ends[to - 1]]
            sizes = self.offsets[some + 1] - self.offsets[some]
            written = np.concatenate([[0], np.cumsum(sizes)])
            data = self.data[np.arange(written[-1]) + np.repeat(self.offsets[some] - written[:-1], sizes)].tobytes()
            edges = written[np.concatenate([[begin], ends[k:to]]) - begin]
            texts += [data[a:b].decode("utf-8", "replace") for a, b in zip(edges[:-1], edges[1:])]
            begin, k = ends[to - 1], to
        return texts


_codecs: dict[str, Codec] = {}


def codec(path: str) -> Codec:
    if path not in _codecs:
        _codecs[path] = Codec(path)
    return _codecs[path]


def encode(docs: DataFrame, path: str, text: str = "text", into: str = "ids") -> DataFrame:
    """Replace a text column by the ids of its whole texts; null texts have none.

    ``path`` names a byte-level BPE tokenizer file that every worker can read.
    """
    kept = docs.drop(text, into)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(path)
        for batch, texts in text_slices(batches, "__text"):
            ids = own.encode_texts(texts)
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).view("<i4")))
            rest = [n for n in batch.schema.names if n != "__text"]
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in rest), lists], [*rest, into])

    return (docs.withColumn("__text", F.col(text)).select(*kept.columns, "__text")
            .mapInArrow(encoded, extended(kept.schema, f"`{into}` array<int>")))


def decode(docs: DataFrame, path: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the text that each list of ids stands for; a null list gives an empty text."""
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(path)
        for batch in batches:
            lists = batch[ids]
            sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            texts = own.decode(lists.flatten().to_numpy(zero_copy_only=False), np.cumsum(sizes, dtype=np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             [*batch.schema.names, into])

    kept = docs.drop(into)
    return kept.mapInArrow(decoded, extended(kept.schema, f"`{into}` string"))


def with_digests(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """Replace a text column by its number of ids and by digests of the ids and of the text decoded from them.

    One step encodes and decodes, so neither ids nor texts leave it: ``n_tokens``,
    ``ids_sha256`` of the decimal ids joined by commas, and ``decoded_sha256``.
    """
    more = ["n_tokens", "ids_sha256", "decoded_sha256"]
    kept = docs.drop(text, *more)

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(path)
        digest = lambda data: sha256(data).hexdigest()
        for batch, texts in text_slices(batches, "__text"):
            ids = own.encode_texts(texts)
            sizes = [len(i) for i in ids]
            decoded = own.decode(np.concatenate(ids), np.cumsum(sizes))
            rest = [n for n in batch.schema.names if n != "__text"]
            yield pa.RecordBatch.from_arrays(
                [*(batch[n] for n in rest), pa.array(sizes, pa.int64()),
                 pa.array([digest(",".join(map(str, i.tolist())).encode()) for i in ids]), pa.array([digest(t.encode()) for t in decoded])],
                [*rest, *more])

    return (docs.withColumn("__text", F.col(text)).select(*kept.columns, "__text")
            .mapInArrow(digested, extended(kept.schema, "n_tokens long, ids_sha256 string, decoded_sha256 string")))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of each document, and digests of its ids and of the text decoded from them."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return with_digests(spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text"), path)
