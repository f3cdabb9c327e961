"""Personal data in texts: exact formats first, then identifiers found by their context.

Addresses, IP numbers, cards and phone numbers with a plain format are the
seeds. The words around them are patterns; Spark scores the graph of patterns
and instances in rounds: a pattern is as good as the share of its instances
known to be personal data, an unknown instance as good as its patterns
together. Identifiers without a plain format that stand in high-confidence
patterns are reported as well, as of the kind that the patterns usually hold.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crumbwise.llm.text import extended, text_slices
from crumbwise.sources.tables import table_path
from crumbwise.workspace import cut_lineage

KINDS = ["email", "ip", "card", "phone"]
LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive where nothing can be given back, so that long runs take linear time.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile("[0-9]")
# An unknown identifier: a token with this many digits, or with an @. Tokens longer than a name gets are cut at
# marks that identifiers lack, as are addresses with many parameters.
MIN_DIGITS, MAX_TOKEN = 5, 64
TOKEN_MARK = re.compile("[0-9@]")
PIECE = re.compile(r"[A-Za-z0-9_@.%+-]+")
# Also an identifier: short groups of digits, the first perhaps after letters, such as 017 555 7713 or DE89 3704 0044.
GROUP = r"(?:\([0-9]{1,4}\)|[0-9]{1,4}+(?![\w:]))"
GROUPS = re.compile(rf"(?<!\w)(?:[A-Za-z]{{1,2}})?{GROUP}(?:[ ./-]{GROUP})++")
EDGE_MARKS = ".,;:!?()[]{}<>\"'"
SPANS = "array<struct<kind: int, start: long, end: long>>"


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(int("0246813579"[int(d)]) for d in even)) % 10 == 0


def seeds(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all plain-format matches, leftmost and non-overlapping per kind."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        # The longest local part that ends here, read backwards.
        begin = at
        while begin > free and LOCAL_PART.match(text, begin - 1, begin):
            begin -= 1
        domain = DOMAIN.match(text, at + 1) if begin < at else None
        if domain:
            found.append((0, begin, domain.end()))
            free = domain.end()
        at = text.find("@", domain.end() if domain else at + 1)
    if DIGITS.search(text):
        found += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256
                                                                   for p in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((2, *m.span()))
        if "+" in text:
            found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(DIGITS.findall(m[0])) <= 15]
    return found


def others(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Identifier-like tokens and groups of digits outside the known spans, with kind -1."""
    taken = sorted((s, e) for _, s, e in known)
    grouped = _clear([m.span() for m in GROUPS.finditer(text) if " " in m[0] and len(DIGITS.findall(m[0])) >= MIN_DIGITS], taken)
    tokens, last = [], 0
    for mark in TOKEN_MARK.finditer(text):
        at = mark.start()
        if at < last:
            continue
        window = text[max(0, at - MAX_TOKEN):at]
        begin = at - len((window.split() or [""])[-1]) if window and not window[-1].isspace() else at
        token = text[begin:at + MAX_TOKEN].split(None, 1)[0]
        if len(token) >= MAX_TOKEN:
            begin = at
            while begin > last and PIECE.match(text, begin - 1, begin):
                begin -= 1
            token = PIECE.match(text, begin)[0]
        last = begin + len(token)
        start = begin + len(token) - len(token.lstrip(EDGE_MARKS))
        end = start + len(token.strip(EDGE_MARKS))
        if "@" in text[start:end] or len(DIGITS.findall(text, start, end)) >= MIN_DIGITS:
            tokens.append((start, end))
    return [(-1, *span) for span in sorted(grouped + _clear(tokens, sorted(taken + grouped)))]


def _clear(spans: list[tuple[int, int]], taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans that touch none of the taken ones; both lists in order."""
    out, k = [], 0
    for start, end in spans:
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        if k == len(taken) or taken[k][0] >= end:
            out.append((start, end))
    return out


def instance(text: str) -> str:
    """What tells an identifier from others: itself in lower case, or a digest of a long one."""
    return text.lower() if len(text) <= MAX_TOKEN else hashlib.sha256(text.lower().encode()).hexdigest()


def patterns(text: str, start: int, end: int) -> list[str]:
    """Words around a span, as the patterns that it stands in."""
    left = text[max(0, start - 3 * MAX_TOKEN):start].lower().split()[-2:]
    right = text[end:end + MAX_TOKEN].lower().split()[:1]
    out = [f"{left[-2]} {left[-1]} _"] if len(left) == 2 else []
    return out + ([f"{left[-1]} _ {right[0]}"] if left and right else [])


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text by its seed spans and by every identifier with its value and patterns."""
    rest = docs.drop(text)
    schema = extended(rest.schema, f"__spans {SPANS}, __found array<struct<kind: int, start: long, end: long, "
                                   "value: string, patterns: array<string>>>")

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())])
        instances = pa.struct([*kinds, pa.field("value", pa.string()), pa.field("patterns", pa.list_(pa.string()))])
        for batch, texts in text_slices(batches, "__text"):
            spans, found = [], []
            for t in texts.to_pylist():
                known = seeds(t)
                spans.append([{"kind": k, "start": s, "end": e} for k, s, e in known])
                found.append([{"kind": k, "start": s, "end": e, "value": instance(t[s:e]), "patterns": patterns(t, s, e)}
                              for k, s, e in known + others(t, known)])
            names = [n for n in batch.schema.names if n != "__text"]
            yield pa.RecordBatch.from_arrays(
                [*(batch[n] for n in names), pa.array(spans, pa.list_(kinds)), pa.array(found, pa.list_(instances))],
                [*names, "__spans", "__found"])

    return docs.withColumn("__text", F.col(text)).select(*rest.columns, "__text").mapInArrow(scanned, schema)


def score_instances(edges: DataFrame, rounds: int = 3, support: int = 3, least: float = 0.5) -> DataFrame:
    """Kind and confidence of unknown instances, from (pattern, value, kind) edges.

    ``kind`` is -1 for unknown values. A pattern needs ``support`` distinct
    known instances of a kind and at least the share ``least`` of all of its
    instances to count.
    """
    edges = cut_lineage(edges.distinct())
    sizes = edges.groupBy("pattern").agg(F.count_distinct("value").alias("n"))
    seeded = edges.where("kind >= 0").select("pattern", "value", "kind", F.lit(1.0).alias("confidence"))
    unknown = edges.where("kind < 0").select("pattern", "value")
    known, found = seeded, None
    for _ in range(rounds):
        scores = (known.groupBy("pattern", "kind").agg(F.sum("confidence").alias("weight"), F.count("*").alias("held"))
                  .where(F.col("held") >= support).join(sizes, "pattern")
                  .withColumn("score", F.col("weight") / (F.col("n") + 1)).where(F.col("score") >= least))
        found = cut_lineage(unknown.join(scores.select("pattern", "kind", "score"), "pattern").groupBy("value", "kind")
                            .agg((1 - F.exp(F.sum(F.log1p(-F.col("score"))))).alias("confidence")))
        known = seeded.unionByName(unknown.join(found, "value").select("pattern", "value", "kind", "confidence"))
    best = Window.partitionBy("value").orderBy(F.desc("confidence"), "kind")
    return found.withColumn("rank", F.row_number().over(best)).where("rank = 1").drop("rank")


def find_private(docs: DataFrame, text: str = "text", confidence: float = 0.8) -> DataFrame:
    """Per row of ``docs``: its columns without the text, ``seeds`` and ``spans``, in order of kind and start.

    ``spans`` has the seeds and what patterns found; kind is a place in
    ``KINDS``, start and end count code points. Null texts have no spans;
    repeated rows keep their own.
    """
    scanned = cut_lineage(scan(docs, text).withColumn("__row", F.monotonically_increasing_id()))
    found = scanned.select("__row", F.explode("__found").alias("f")).select("__row", "f.*")
    edges = found.select(F.explode("patterns").alias("pattern"), "value", "kind")
    likely = score_instances(edges).where(F.col("confidence") >= confidence).select("value", F.col("kind").alias("as"))
    more = (found.where("kind < 0").join(likely, "value").groupBy("__row")
            .agg(F.collect_list(F.struct(F.col("as").alias("kind"), "start", "end")).alias("__more")))
    joined = F.concat("__spans", F.coalesce("__more", F.array().cast(SPANS)))
    return (scanned.join(more, "__row", "left").withColumn("seeds", F.sort_array("__spans"))
            .withColumn("spans", F.sort_array(joined)).drop("__row", "__spans", "__found", "__more"))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans by the first one's."""
    by_place = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))

    def step(done: Column, s: Column) -> Column:
        gap = F.substring(text, (done["at"] + 1).cast("int"), F.greatest(s["start"] - done["at"], F.lit(0)).cast("int"))
        tag = F.concat(F.lit("["), F.upper(F.get(F.array(*map(F.lit, KINDS)), s["kind"])), F.lit("]"))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.concat(done["out"], gap, F.when(s["start"] >= done["at"], tag).otherwise("")).alias("out"))

    return F.when(F.size(spans) > 0, F.aggregate(by_place, start, step, lambda done: F.concat(
        done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text))))).otherwise(text)


def redacted(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents with all personal data replaced; same rows and columns."""
    tag = F.xxhash64(F.col(text))
    found = find_private(docs.select(F.col(key).alias("__key"), tag.alias("__own"), F.col(text).alias("text")))
    found = found.where(F.size("spans") > 0).select("__key", "__own", "spans").dropDuplicates(["__key", "__own"])
    same = F.col(key).eqNullSafe(F.col("__key")) & F.col("__tag").eqNullSafe(F.col("__own"))
    spans = F.coalesce("spans", F.array().cast(SPANS))
    return (docs.withColumn("__tag", tag).join(found, same, "left")
            .withColumn(text, redact(F.col(text), spans)).select(*docs.columns))


def _listed(spans: str) -> Column:
    name = lambda s: F.get(F.array(*map(F.lit, KINDS)), s["kind"])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def count_kind(spans: str, kind: int) -> Column:
    """How many spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where does each document hold personal data: counts per kind and all spans."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    counts = [count_kind("seeds", k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return find_private(docs).select("doc_id", *counts, F.sha2(_listed("seeds").cast("binary"), 256).alias("base_sha256"),
                                     _listed("spans").alias("spans"))
