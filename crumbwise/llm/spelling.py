"""Spelling variants: words one edit apart, and the common form behind each rare one.

Two words that differ by one inserted, deleted or replaced character are found
without comparing all pairs. One word of a pair gives two chunks that do not
overlap, its halves; the other gives its positional grams. One edit leaves at
least one chunk whole and moves it by at most one place, so words meet where a
chunk equals a gram that stands within one place of it; grams that stand
elsewhere could never match and are not made. The edit distance then decides.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crumbwise.workspace import cut_lineage

# Letters of western European languages; the two signs among them count as letters.
RUN = "[A-Za-zÀ-ÿ]+"
MIN_LENGTH, MIN_COUNT = 6, 5
# How many times as common as a word its form must be.
DOMINANCE = 5


def lower_ascii(text: Column) -> Column:
    """A to Z in lower case, all other characters as they are."""
    return F.when(F.lower(text) == text, text).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def letter_runs(docs: DataFrame, text: str = "text", into: str = "run") -> DataFrame:
    """One row for every run of letters in the whole texts, A to Z in lower case, in place of the text.

    Null and empty texts give no rows; the other columns are repeated.
    """
    runs = F.explode(F.regexp_extract_all(F.col(text), F.lit(RUN), F.lit(0)))
    return docs.select(*[F.col(c) for c in docs.columns if c not in (text, into)], runs.alias(into)).withColumn(
        into, lower_ascii(F.col(into)))


def count_words(runs: DataFrame, run: str = "run", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and its occurrences ``n``, for words long and common enough; nulls are no words."""
    return (runs.select(F.col(run).alias("word")).where(F.length("word") >= min_length)
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))


def _pieces(words: DataFrame, lengths: Column) -> DataFrame:
    """The grams of each word that may equal a chunk of a word of the given ``lengths``, each with one quarter beside it.

    One edit leaves a chunk whole and one quarter of the rest, so words meet on
    both. A piece before the edit keeps its place, one behind it moves by the
    difference in length. For a word's own length, the grams are its chunks.
    """
    sized = words.select("word", "n", F.length("word").alias("size")).withColumn("length", F.explode(lengths))
    start, half, moved = F.col("start"), F.floor(F.col("length") / 2).cast("int"), F.col("size") - F.col("length")
    begin, end = F.when(start == 0, half).otherwise(0), F.when(start == 0, F.col("length")).otherwise(half)
    middle = F.floor((begin + end) / 2).cast("int")
    piece = lambda at, to, by: F.substring("word", at + by + 1, to - at)
    return sized.withColumn("start", F.explode(F.array(F.lit(0), half))).select(
        "word", "n", "size", "length", "start", piece(start, start + half, F.when(start == 0, 0).otherwise(moved)).alias("chunk"),
        F.posexplode(F.array(piece(begin, middle, F.lit(0)), piece(middle, end, moved))).alias("side", "quarter"))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct words that are one edit apart, in both directions: word, n, near, near_n."""
    # The shorter word of a pair gives the chunks; of two equally long ones, the first in code-point order.
    one = _pieces(words, F.array("size")).alias("one")
    other = _pieces(words, F.array(F.col("size") - 1, "size")).alias("other")
    met = one.join(other, ["length", "start", "side", "chunk", "quarter"]).where(
        ((F.col("other.size") > F.col("one.size")) | (F.col("other.word") > F.col("one.word")))
        & (F.levenshtein("one.word", "other.word", 1) == 1))
    pair = lambda a, b: F.struct(F.col(f"{a}.word").alias("word"), F.col(f"{a}.n").alias("n"),
                                 F.col(f"{b}.word").alias("near"), F.col(f"{b}.n").alias("near_n"))
    return (met.select(pair("one", "other").alias("there"), pair("other", "one").alias("back")).distinct()
            .select(F.explode(F.array("there", "back")).alias("pair")).select("pair.*"))


def spelling_variants(words: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """Each word's common form and root, for distinct words ``word`` with counts ``n``.

    ``n_near`` counts the words one edit away. ``form`` is the most common of them
    (the first in code-point order on ties) if it is at least ``dominance`` times
    as common as the word, else null; ``root`` follows forms to the last, and is
    the word itself where it has no form. An empty table gives an empty one.
    """
    words = cut_lineage(words.select("word", "n"))
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    formed = (F.col("n") * dominance) <= -F.col("best.less")
    judged = cut_lineage(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(formed, F.col("best.near")).alias("form"), F.when(formed, -F.col("best.less")).alias("form_n")))
    # Counts grow along the way, so it ends; each step doubles how far a root looks.
    roots = judged.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = cut_lineage(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                      F.col("next").isNotNull().alias("moved")))
        roots = step.drop("moved")
        if step.where("moved").isEmpty():
            break
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near",
                                                     "form_n")
