"""Toxicity scores from a bidirectional gated recurrent network with attention.

Every word enters the network as evidence from two inputs: the word itself
and the runs of characters in it, so that inflected or unseen forms of an
insult count too. Evidence is the log-odds with which a word (or character
run) occurs in toxic texts, kept in two hashed tables. A gated recurrent
network reads windows of words in both directions, attention pools its states
and a logistic unit scores the window. A document's score is that of its most
toxic window; windows overlap by a quarter and cover the whole text.

Training is plain numpy on the Spark driver over a sample of labelled texts
whose size is bounded by ``max_texts`` and ``max_chars``; scoring runs in
tasks, one pass over the texts, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crumbwise.llm.text import Words, extended, mix, text_slices
from crumbwise.sources.tables import table_path

WINDOW, STRIDE = 64, 48
HIDDEN = 8
GRAM = 4
SLOTS = 1 << 18
FOLDS = 5
# Everything in ASCII that is neither a letter nor a digit parts words.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class Evidence:
    """Words of some texts as table slots, with the character runs of each distinct word."""

    slots: np.ndarray       # table slot of each distinct word
    grams: np.ndarray       # table slots of the character runs of all distinct words
    gram_ends: np.ndarray   # where each distinct word's runs end
    ids: np.ndarray         # distinct word of each word
    bounds: np.ndarray      # word range of each text


def evidence(texts: pa.Array) -> Evidence:
    words = Words(texts, SEPARATORS, LOWER, GRAM)
    _, where, ids = np.unique(words.hashes, return_index=True, return_inverse=True)
    starts, ends = words.starts[where], words.ends[where]
    runs = np.maximum(ends - starts - GRAM + 1, 1)
    gram_ends = np.cumsum(runs)
    at = np.arange(gram_ends[-1] if len(runs) else 0) + np.repeat(starts - (gram_ends - runs), runs)
    # A run that begins a word differs from the same run inside one.
    leading = np.zeros(len(at), np.uint64)
    leading[gram_ends - runs] = 1
    grams = mix(words.grams[at] + leading) % np.uint64(SLOTS)
    short = np.flatnonzero(ends - starts < GRAM)
    slots = words.hashes[where] % np.uint64(SLOTS)
    grams[gram_ends[short] - 1] = slots[short]
    return Evidence(slots.astype(np.int64), grams.astype(np.int64), gram_ends, ids.ravel(), words.bounds)


def inputs(e: Evidence, tables: np.ndarray) -> np.ndarray:
    """Per distinct word: its own log-odds, and the highest and the mean of its character runs."""
    out = np.zeros((len(e.slots), 3), np.float32)
    if len(e.slots):
        begins = np.concatenate([[0], e.gram_ends[:-1]])
        runs = tables[1][e.grams]
        out[:, 0] = tables[0][e.slots]
        out[:, 1] = np.maximum.reduceat(runs, begins)
        out[:, 2] = np.add.reduceat(runs, begins) / (e.gram_ends - begins)
    return out


def windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and text of overlapping windows that cover every word; none for empty texts."""
    counts = np.diff(bounds)
    n = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(counts)), n)
    k = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
    start = np.minimum(k * STRIDE, np.maximum(counts[text] - WINDOW, 0))
    return bounds[text] + start, np.minimum(counts[text], WINDOW), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Two gated recurrent layers, one per direction, attention pooling and a logistic unit."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.p: dict[str, np.ndarray] = {"attend": np.zeros(2 * HIDDEN), "out": rng.normal(0, .5, 2 * HIDDEN),
                                         "bias": np.zeros(1)}
        for d in "fb":
            self.p |= {f"w{d}": rng.normal(0, .4, (3, 3 * HIDDEN)), f"c{d}": np.zeros(3 * HIDDEN),
                       f"u{d}": rng.normal(0, .3, (HIDDEN, 3 * HIDDEN))}
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def entering(self, x: np.ndarray) -> dict[str, np.ndarray]:
        """What each distinct word adds to the gates of both layers, and a last row for padding."""
        return {d: np.vstack([x @ self.p[f"w{d}"] + self.p[f"c{d}"], np.zeros((1, 3 * HIDDEN), np.float32)])
                for d in "fb"}

    def _layer(self, d: str, rows: np.ndarray, into: np.ndarray, keep: bool):
        """States after every step, over time-major word rows; row -1 is padding."""
        steps, n = rows.shape
        u, h = self.p[f"u{d}"], np.zeros((n, HIDDEN), np.float32)
        states, trace = np.empty((steps, n, HIDDEN), np.float32), []
        padded = (rows < 0).any()
        for t in (range(steps) if d == "f" else range(steps - 1, -1, -1)):
            a, b = into[rows[t]], h @ u
            gate = _sigmoid(a[:, :2 * HIDDEN] + b[:, :2 * HIDDEN])
            z, r, c = gate[:, :HIDDEN], gate[:, HIDDEN:], b[:, 2 * HIDDEN:]
            new = np.tanh(a[:, 2 * HIDDEN:] + r * c)
            if padded:
                z = np.where(rows[t][:, None] < 0, np.float32(0), z)
            if keep:
                trace.append((t, h, z, r, c, new))
            h = h + z * (new - h)
            states[t] = h
        return states, trace

    def forward(self, rows: np.ndarray, into: dict[str, np.ndarray], keep: bool = False):
        """Logits of windows given as time-major rows of ``entering``'s result."""
        f, tf = self._layer("f", rows, into["f"], keep)
        b, tb = self._layer("b", rows, into["b"], keep)
        h = np.concatenate([f, b], 2)
        e = h @ self.p["attend"]
        e[rows < 0] = -1e9
        a = np.exp(e - e.max(0))
        a /= a.sum(0)
        pooled = np.einsum("tn,tnh->nh", a, h)
        return pooled @ self.p["out"] + self.p["bias"], (h, a, pooled, tf, tb)

    def gradients(self, rows, x, y):
        """Gradients of the mean logistic loss over the windows."""
        # Only the rows in use, once per place.
        x = np.vstack([x[rows.ravel()], np.zeros((1, 3), np.float32)])
        rows = np.where(rows < 0, -1, np.arange(rows.size).reshape(rows.shape))
        logits, (h, a, pooled, tf, tb) = self.forward(rows, self.entering(x[:-1]), True)
        g = {k: np.zeros_like(v) for k, v in self.p.items()}
        miss = ((_sigmoid(logits) - y) / len(y)).astype(np.float32)
        g["out"], g["bias"] = pooled.T @ miss, miss.sum(keepdims=True)
        to_pool = miss[:, None] * self.p["out"]
        to_e = a * (np.einsum("nh,tnh->tn", to_pool, h) - (to_pool * pooled).sum(1))
        g["attend"] = np.einsum("tn,tnh->h", to_e, h)
        to_h = a[:, :, None] * to_pool + to_e[:, :, None] * self.p["attend"]
        for d, trace, own in (("f", tf, to_h[:, :, :HIDDEN]), ("b", tb, to_h[:, :, HIDDEN:])):
            u, later = self.p[f"u{d}"], 0
            for t, before, z, r, c, new in reversed(trace):
                dh = own[t] + later
                dn = dh * z * (1 - new * new)
                dz = dh * (new - before) * z * (1 - z)
                dr = dn * c * r * (1 - r)
                recurrent = np.concatenate([dz, dr, dn * r], 1)
                entering = np.concatenate([dz, dr, dn], 1)
                g[f"u{d}"] += before.T @ recurrent
                g[f"w{d}"] += x[rows[t]].T @ entering
                g[f"c{d}"] += entering.sum(0)
                later = dh * (1 - z) + recurrent @ u.T
        return g


def _rows(ids, start, length) -> np.ndarray:
    """Time-major distinct-word rows of windows; -1 past a window's end."""
    t = np.arange(length.max())[:, None]
    inside = t < length
    return np.where(inside, ids[np.where(inside, start + t, start)], -1)


def window_logits(net: Network, e: Evidence, x: np.ndarray, start, length, size: int = 2048) -> np.ndarray:
    """Logits of all windows; short windows apart from full ones, so that full ones need no padding.

    What words add to the gates takes far more memory than the words, so only those of the present windows have it.
    """
    out = np.empty(len(start), np.float32)
    order = np.argsort(length, kind="stable")
    cuts = np.searchsorted(length[order], WINDOW)
    for part in (order[:cuts], order[cuts:]):
        for k in range(0, len(part), size):
            some = part[k:k + size]
            rows = _rows(e.ids, start[some], length[some])
            used = np.zeros(len(x) + 1, bool)
            used[rows] = True
            used[-1] = False
            place = np.cumsum(used, dtype=np.int32) - 1
            place[-1] = -1
            out[some] = net.forward(place[rows], net.entering(x[used[:-1]]))[0]
    return out


def _log_odds(e: Evidence, toxic: np.ndarray, use: np.ndarray) -> np.ndarray:
    """Both tables from the texts chosen by ``use``; each text counts a word once."""
    texts = np.repeat(np.arange(len(toxic)), np.diff(e.bounds))
    seen = np.sort(texts * len(e.slots) + e.ids)
    seen = seen[np.concatenate([[True], seen[1:] != seen[:-1]])]
    text, word = np.divmod(seen, len(e.slots))
    chosen = use[text]
    text, word = text[chosen], word[chosen]
    total = [max(1, (use & (toxic == k)).sum()) for k in (0, 1)]
    of = [np.bincount(word[toxic[text] == k], minlength=len(e.slots)) for k in (0, 1)]
    runs = np.repeat(np.arange(len(e.slots)), np.diff(np.concatenate([[0], e.gram_ends])))
    tables = np.zeros((2, SLOTS), np.float32)
    for table, slots, rows in ((0, e.slots, slice(None)), (1, e.grams, runs)):
        clean, bad = (np.bincount(slots, weights=x[rows], minlength=SLOTS) for x in of)
        odds = np.log((bad + .5) / (total[1] + 1)) - np.log((clean + .5) / (total[0] + 1))
        # Rarely seen entries say little.
        tables[table] = np.clip(odds, -4, 8) * (bad + clean) / (bad + clean + 3)
    return tables


@dataclass
class ToxicityModel:
    tables: np.ndarray
    net: Network

    def score(self, texts: pa.Array) -> np.ndarray:
        """Score 0 to 1 of each text: its most toxic window's; 0 for texts without words."""
        e = evidence(texts)
        start, length, text = windows(e.bounds)
        scores = np.zeros(len(texts))
        if len(start):
            logits = window_logits(self.net, e, inputs(e, self.tables), start, length)
            np.maximum.at(scores, text, _sigmoid(logits.astype(np.float64)))
        return scores


def train(texts: list[str], toxic: list[int], steps: int = 240, batch: int = 192, seed: int = 7) -> ToxicityModel:
    """Fit tables and network to labelled texts.

    A label says that a text is toxic, not where. Each pass therefore picks
    every text's most toxic window by the present network (at first by plain
    evidence) and learns from those. The evidence a text trains on comes from
    the other folds, so that the network sees it as it will on new texts.
    """
    net, y = Network(seed), np.asarray(toxic, np.int64)
    e = evidence(pa.array(texts, pa.string()))
    start, length, text = windows(e.bounds)
    if len(np.unique(y)) < 2 or not len(start):
        net.p["bias"][:] = -6 if not y.any() else 6
        return ToxicityModel(np.zeros((2, SLOTS), np.float32), net)
    rng = np.random.default_rng(seed)
    fold = rng.integers(0, FOLDS, len(y))
    # One row per (fold, distinct word): texts of a fold read their own copy.
    x = np.vstack([inputs(e, _log_odds(e, y, fold != k)) for k in range(FOLDS)])
    held = Evidence(e.slots, e.grams, e.gram_ends,
                    e.ids + np.repeat(fold, np.diff(e.bounds)) * len(e.slots), e.bounds)
    sums = np.concatenate([[0], np.cumsum(np.maximum(x[held.ids, :2], 0).sum(1, dtype=np.float64))])
    rank = sums[start + length] - sums[start]
    first = {k: np.zeros_like(v) for k, v in net.p.items()}
    second = {k: np.zeros_like(v) for k, v in net.p.items()}
    done = 0
    while done < steps:
        order = np.lexsort((rank, text))
        top = order[np.append(np.flatnonzero(np.diff(text[order])), len(order) - 1)]
        for _ in range(max(1, steps // (6 * max(1, len(top) // batch)))):
            rng.shuffle(top)
            for k in range(0, len(top), batch):
                some, done = top[k:k + batch], done + 1
                g = net.gradients(_rows(held.ids, start[some], length[some]), x, y[text[some]])
                for name, value in g.items():
                    first[name] = .9 * first[name] + .1 * value
                    second[name] = .99 * second[name] + .01 * value * value
                    rate = .02 * min(1, 2 - 2 * min(done, steps) / steps)
                    net.p[name] -= (rate * first[name] / (1 - .9 ** done)
                                    / (np.sqrt(second[name] / (1 - .99 ** done)) + 1e-7)).astype(np.float32)
        rank = window_logits(net, held, x, start, length)
    return ToxicityModel(_log_odds(e, y, np.ones(len(y), bool)), net)


def fit_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id",
                 max_texts: int = 3000, max_chars: int = 16_000_000) -> ToxicityModel:
    """Train on a bounded sample of labelled texts, half of each class as far as there are enough.

    The sample is drawn from ``labels`` alone, in the order of a hash of ``key``, so it is the
    same in every run; only its texts are then fetched from ``docs``. ``max_texts`` bounds the rows
    and ``max_chars`` the text that the driver holds. Texts longer than a 256th
    of that are left out one by one. Rows without a label or text do not count; without any
    labelled text every text scores as clean. Where only one of the sampled classes
    has a text left, an error is raised.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    rank = F.xxhash64(F.col("key").cast("string"))
    halves = [known.where(F.col("label") == k).withColumn("rank", rank).orderBy("rank", "key").limit(max_texts // 2) for k in (0, 1)]
    chosen = halves[0].unionByName(halves[1]).distinct()
    order = Window.partitionBy("label").orderBy("rank", F.xxhash64("text")).rowsBetween(Window.unboundedPreceding, 0)
    rows = (docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where(F.length("text") <= max_chars // 256)
            .join(F.broadcast(chosen), "key")
            .withColumn("chars", F.sum(F.length("text")).over(order)).withColumn("texts", F.count("*").over(order))
            .where((F.col("chars") <= max_chars // 2) & (F.col("texts") <= max_texts // 2))
            .select("rank", "text", "label").collect())
    found = {r.label for r in rows}
    missing = {r.label for r in chosen.select("label").distinct().collect()} - found
    if found and missing:
        raise ValueError(f"no text of at most {max_chars // 256} characters is labelled {missing.pop()} among those sampled")
    rows.sort(key=lambda r: (r.rank, r.text))
    return train([r.text for r in rows], [r.label for r in rows])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "toxicity") -> DataFrame:
    """Add the toxicity score of every whole text as column ``into``; null texts count as empty."""
    source = "__text"

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, source):
            kept = batch.select([n for n in batch.schema.names if n != source])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(model.score(texts), pa.float64())],
                                             [*kept.schema.names, into])

    kept = docs.drop(into)
    schema = extended(kept.schema, f"`{into}` double")
    return kept.withColumn(source, F.col(text)).mapInArrow(scored, schema)


def held_out(key: str):
    """Rows kept from training: a fifth, by a checksum of the key's text."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def corpus_model(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """Train on the labelled documents of a corpus that are not held out."""
    docs, labels = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "labels"))
    return fit_toxicity(docs, labels.where(~held_out("doc_id")))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic is each document: a score for every whole text and the resulting decision."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    scored = score_toxicity(docs.select("doc_id", "text"), corpus_model(spark, tables_dir), into="score")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
