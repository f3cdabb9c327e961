"""Document fingerprints by winnowing.

Every run of ``GRAM`` characters is hashed; of each ``SPAN`` consecutive
hashes the smallest is kept with its position, the rightmost one on ties. Two texts that
share ``GRAM + SPAN - 1`` characters in a row therefore always share a kept
hash, wherever the passage stands, and no shared passage shorter than
``GRAM`` is ever reported.

A fingerprint is text: base64 of little-endian pairs of 32-bit numbers, hash
and position in code points, in order of position.
"""

from __future__ import annotations

from base64 import b64decode, b64encode

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crumbwise.llm.text import mix, powers

GRAM, SPAN = 16, 48
# Characters hashed in one step; bounds the working arrays, not the text.
BLOCK = 1 << 20
_BASE = np.uint64(0xD6E8FEB86659FD93)
_POWERS = powers(_BASE, GRAM + 1)
PAIRS = np.dtype([("hash", "<u4"), ("position", "<u4")])


def gram_hashes(codes: np.ndarray) -> np.ndarray:
    """32-bit hash of the ``GRAM`` characters from each place on, by doubling the run's length."""
    h, n = mix(codes.astype(np.uint64) + np.uint64(1)), 1
    while n < GRAM:
        h = h[:-n] * _POWERS[n] + h[n:]
        n *= 2
    return mix(h) >> np.uint64(32)


def winnow(text: str) -> np.ndarray:
    """Kept hashes and positions; a text shorter than ``GRAM`` has one hash of all of it, an empty one none."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    if len(codes) < GRAM:
        whole = mix(np.array([(mix(codes.astype(np.uint64) + np.uint64(1)) * _POWERS[:len(codes)]).sum(dtype=np.uint64)]))
        return np.array([(int(whole[0] >> np.uint64(32)), 0)] if len(codes) else [], PAIRS)
    kept = []
    last = len(codes) - GRAM + 1
    for at in range(0, max(1, last - SPAN + 1), BLOCK):
        hashes = gram_hashes(codes[at:at + BLOCK + SPAN + GRAM - 2])
        # High half: the hash; low half: the position counted down, so that the rightmost wins ties.
        low = (np.uint64(0xFFFFFFFF) - np.arange(at, at + len(hashes), dtype=np.uint64)) | (hashes << np.uint64(32))
        n, span = 1, min(SPAN, len(low))
        while n < span:
            more = min(n, span - n)
            low = np.minimum(low[:-more], low[more:])
            n += more
        kept.append(low[np.concatenate([[True], low[1:] != low[:-1]])])
    chosen = np.concatenate(kept)
    chosen = chosen[np.concatenate([[True], chosen[1:] != chosen[:-1]])]
    out = np.empty(len(chosen), PAIRS)
    out["hash"], out["position"] = chosen >> np.uint64(32), np.uint64(0xFFFFFFFF) - (chosen & np.uint64(0xFFFFFFFF))
    return out


def decode(fingerprint: str) -> np.ndarray:
    return np.frombuffer(b64decode(fingerprint), PAIRS)


def likeness(a: str, b: str) -> float:
    """Shared share of two fingerprints' distinct hashes, 0 to 1; 1 for two empty ones."""
    if a == b:
        return 1.0
    x, y = np.unique(decode(a)["hash"]), np.unique(decode(b)["hash"])
    shared = len(np.intersect1d(x, y, assume_unique=True))
    return shared / (len(x) + len(y) - shared)


def fingerprint(text: str | None) -> str:
    """The fingerprint of a whole text; null counts as empty."""
    return b64encode(winnow(text or "").tobytes()).decode()


@F.pandas_udf(T.StringType())
def _fingerprints(texts: pd.Series) -> pd.Series:
    return texts.fillna("").map(fingerprint)


@F.pandas_udf(T.DoubleType())
def _likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([likeness(x or "", y or "") for x, y in zip(a, b)], dtype="float64")


def with_fingerprint(docs: DataFrame, text: str = "text", into: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of every whole text; null texts count as empty."""
    return docs.withColumn(into, _fingerprints(F.col(text)))


def with_likeness(docs: DataFrame, one: str, other: str, into: str = "likeness") -> DataFrame:
    """Add how alike two fingerprint columns are."""
    return docs.withColumn(into, _likeness(F.col(one), F.col(other)))
