"""Quality rules: per-text counts and boilerplate lines found across documents.

Boilerplate (menus, notices, licence footers) shows in how often a line comes
back on the same host. Lines are normalised and hashed, and the distinct
documents of each host that hold a line are counted. Lines above the limit
are removed; a document that loses most of its words with them is rejected.
Short lines recur by chance, the more so the larger the host, so their limit
grows with it. Long lines do not, so a fixed number of documents is enough
for them on hosts of any size. It leaves room for copies of one document with
so many edits that they count as several.

Copies of one document are not boilerplate, so they count once. Documents are
told apart by their whole texts. Copies with small edits are recognised by
samples of their three-word windows, drawn from all over the text: one whole
sample must agree, which a shared passage alone hardly achieves. Everything is
built from DataFrame functions; a text is parsed once and only counts and
hashes move on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbwise.sources.tables import table_path
from crumbwise.workspace import cut_lineage

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
LONG_LINE = 40
SAMPLES = 4
SAMPLE_WINDOWS = 16


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != "")


def line_hash(line: Column) -> Column:
    """Hash of a line without regard to case, digits and white space."""
    plain = F.translate(F.lower(line), "123456789" + SPACE, "000000000")
    return F.xxhash64(plain)


def _bare(text: Column) -> Column:
    return F.translate(text, SPACE, "")


def _windows(hashes: Column) -> Column:
    """Hashes of all runs of three words, from the words' hashes."""
    n = F.size(hashes)
    pairs = F.zip_with(hashes, F.slice(hashes, F.lit(2), n), lambda a, b: F.xxhash64(a, b))
    runs = F.zip_with(pairs, F.slice(hashes, F.lit(3), n), lambda ab, c: F.xxhash64(ab, c))
    return F.slice(runs, F.lit(1), F.greatest(n - 2, F.lit(0)))


def _repeated_words(ranked: Column) -> Column:
    """Words inside windows that occur twice or more; ``ranked`` has (hash, place) in order."""
    n = F.size(ranked)
    equal = F.filter(F.zip_with(ranked, F.slice(ranked, F.lit(2), n), lambda a, b: F.when(
        a["hash"] == b["hash"], F.struct(a["at"].alias("a"), b["at"].alias("b")))), lambda x: x.isNotNull())
    places = F.sort_array(F.array_distinct(F.flatten(F.transform(equal, lambda x: F.array(x["a"], x["b"])))))
    # A window adds the words that the one before does not cover.
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("total"))
    return F.aggregate(places, start, lambda s, at: F.struct(
        at.alias("last"), (s["total"] + F.least(F.lit(3), at - s["last"])).alias("total")), lambda s: s["total"])


def _samples(hashes: Column) -> Column:
    """Digests of samples of a text's windows, from their distinct hashes in order.

    The hashes are dealt into classes, and the smallest of each class are a
    sample. A class with too few windows gives none: it would say too little.
    """
    def dealt(lowest: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(SAMPLES - 1)), lambda k: F.slice(
            F.filter(lowest, lambda h: F.pmod(h, F.lit(SAMPLES)) == k), 1, SAMPLE_WINDOWS))

    # As the element of an array, the lowest hashes are found once and not again for each sample.
    samples = F.transform(F.array(F.slice(hashes, 1, 2 * SAMPLES * SAMPLE_WINDOWS)), dealt)[0]
    return F.transform(F.filter(samples, lambda s: F.size(s) == SAMPLE_WINDOWS), lambda s: F.xxhash64(s))


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add word, symbol and repetition counts of each whole text, its lines and what tells it apart.

    A null text has no words. ``__lines`` holds hash and word characters of
    each distinct line with a word; ``__identity`` is equal for equal texts, and
    texts with small differences have some of their ``__samples`` in common.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(t, "\n"), lambda line: _bare(line) != "")
    return (
        docs.withColumn("__words", words_of(t)).withColumn("__split", lines)
        .withColumn("__hashes", F.transform("__words", lambda w: F.xxhash64(w)))
        .withColumn("__ranked", F.sort_array(F.transform(
            _windows(F.col("__hashes")), lambda h, i: F.struct(h.alias("hash"), i.alias("at")))))
        .withColumns({
            "n_words": F.size("__words").cast("long"),
            "word_chars": F.length(_bare(t)).cast("long"),
            "n_symbols": (F.length(t) - F.length(F.translate(t, SYMBOLS, ""))).cast("long"),
            "n_dup_lines": (F.size("__split") - F.size(F.array_distinct("__split"))).cast("long"),
            "n_repeat_words": _repeated_words(F.col("__ranked")).cast("long"),
            "__identity": F.xxhash64(t),
            "__samples": _samples(F.array_distinct(F.col("__ranked")["hash"])),
            "__lines": F.array_distinct(F.transform("__split", lambda line: F.struct(
                line_hash(line).alias("hash"), F.length(_bare(line)).alias("chars")))),
        }).drop("__words", "__split", "__hashes", "__ranked"))


def _originals(texts: DataFrame) -> DataFrame:
    """``original`` for each text (``__host``, ``identity``) that shares a sample with another text of its host.

    Texts take the smallest name among those they share a sample with. The
    second time joins copies that had different samples left after their edits.
    """
    dealt = texts.select("__host", "__identity", F.explode("__samples").alias("sample")).distinct()
    shared = dealt.groupBy("__host", "sample").agg(F.min("__identity").alias("least"), F.count("*").alias("n")).where("n > 1")
    linked = cut_lineage(dealt.join(shared.drop("n"), ["__host", "sample"]))
    first = linked.groupBy("__host", "__identity").agg(F.min("least").alias("original"))
    least = linked.join(first, ["__host", "__identity"]).groupBy("__host", "sample").agg(F.min("original").alias("original"))
    return cut_lineage(linked.join(least, ["__host", "sample"]).groupBy("__host", "__identity")
                       .agg(F.min("original").alias("original")))


def judge(docs: DataFrame, text: str = "text", host: str = "source", min_documents: int = 10,
          max_share: float = 0.02, max_documents: int = 100, max_removed: float = 0.5) -> DataFrame:
    """One verdict per row of ``docs``: its columns without the text, its counts and the decision.

    A line is boilerplate when more than ``min_documents`` distinct documents
    of its host hold it, and more than ``max_share`` of them; for a line of
    ``LONG_LINE`` characters or more, white space aside, more than
    ``max_documents`` are enough whatever their share. ``base_failed``
    marks texts that are short or repeat themselves; ``kept`` is false for
    those and for texts of which boilerplate makes up over ``max_removed``.
    ``removed_lines`` has the hashes of the lines to remove. Rows without a
    host count as one host; repeated rows each get their verdict.
    """
    base = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words"))
    counted = cut_lineage(text_counts(docs.withColumn("__text", F.col(text)), "__text").drop(text, "__text")
                          .withColumn("__host", F.coalesce(F.col(host).cast("string"), F.lit("")))
                          .withColumn("__row", F.monotonically_increasing_id()))
    lines = counted.select("__row", "__host", "__identity", F.explode("__lines").alias("line")).select(
        "__row", "__host", "__identity", "line.*")
    originals = _originals(counted)

    def once(rows: DataFrame) -> DataFrame:
        """The distinct rows when copies go by the name of their original."""
        named = rows.distinct().join(originals, ["__host", "__identity"], "left")
        return named.withColumn("__identity", F.coalesce("original", "__identity")).drop("original").distinct()

    hosts = once(counted.select("__host", "__identity")).groupBy("__host").agg(F.count("*").alias("documents"))
    long = F.col("chars") >= LONG_LINE
    common = (once(lines.select("__host", "hash", "__identity", long.alias("long")))
              .groupBy("__host", "hash", "long").agg(F.count("*").alias("holders")).where(F.col("holders") > min_documents)
              .join(hosts, "__host").where(
                  (F.col("long") & (F.col("holders") > max_documents)) | (F.col("holders") > max_share * F.col("documents")))
              .select("__host", "hash").distinct())
    removed = (lines.join(common, ["__host", "hash"]).groupBy("__row")
               .agg(F.sum("chars").alias("removed_chars"), F.collect_set("hash").alias("removed_lines")))
    gone = F.coalesce("removed_chars", F.lit(0))
    return (counted.join(removed, "__row", "left").withColumn("base_failed", base)
            .withColumn("kept", ~base & (gone <= max_removed * F.col("word_chars")))
            .drop("__row", "__host", "__identity", "__samples", "__lines", "removed_chars"))


def clean(docs: DataFrame, text: str = "text", key: str = "doc_id", **limits) -> DataFrame:
    """Keep the documents that pass ``judge``, without their boilerplate lines; same columns."""
    tag = F.xxhash64(F.col(text))
    verdicts = judge(docs.select(F.col(key).alias("__key"), tag.alias("__own"), F.col(text).alias("text"),
                                 F.col(limits.pop("host", "source")).alias("host")), host="host", **limits)
    kept = verdicts.where("kept").select("__key", "__own", "removed_lines").dropDuplicates(["__key", "__own"])
    rest = F.array_join(F.filter(F.split(text, "\n"), lambda line: ~F.array_contains(
        F.col("removed_lines"), line_hash(line)) | (_bare(line) == "")), "\n")
    return (docs.withColumn("__tag", tag)
            .join(kept, F.col(key).eqNullSafe(F.col("__key")) & F.col("__tag").eqNullSafe(F.col("__own")))
            .withColumn(text, F.when(F.col("removed_lines").isNull(), F.col(text)).otherwise(rest))
            .select(*docs.columns))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are fit for training: counts of every whole text and the verdict."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text", "source")
    return judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                              "base_failed", "kept")
