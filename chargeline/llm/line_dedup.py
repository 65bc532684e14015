"""Removal of passages that repeat across a corpus, by overlapping windows of lines and sentences.

A text is cut into units: its lines, and in place of lines of over 50 words their sentences.  Every
three consecutive non-blank units are hashed (128 bits), and so are one or two with over 50 words and
all units of a text that has fewer than three.  The earliest place of a window, by document id and then
by position, keeps it; every later place is covered, and units under covered windows are removed.  A
removed unit always has an equal one further ahead in the corpus, so none disappears altogether.

All steps are DataFrame functions.  Windows are counted with partial aggregation before they are
shuffled, and the join back to their places is one that Spark can split where a passage is shared
by very many documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeline.llm.storage import read_table
from chargeline.session import cut_lineage

WINDOW_UNITS = 3
LONG_WORDS = 50  # longer lines are cut into sentences, and longer passages count however few units they have
# Not after short abbreviations and initials.  The first tests are implied, but settle most places at once.
SENTENCE_START = r"(?<=\s)(?=\S)(?<=[.!?]\s{1,9})(?<=[^\s.]{3}[.!?]\s{1,9})"


def _words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"\S+"))


def _units(text: str) -> Column:
    """The units of a text column in order, blank lines included: ``line`` (its number) and ``text``."""
    def cut(line: Column, i: Column) -> Column:
        long = (F.length(line) > 2 * LONG_WORDS) & (_words(line) > LONG_WORDS)
        return F.transform(F.when(long, F.split(line, SENTENCE_START, -1)).otherwise(F.array(line)), lambda t: F.struct(i.alias("line"), t.alias("text")))

    return F.flatten(F.transform(F.split(text, "\n", -1), cut))


def _windows(texts: DataFrame, size: int) -> DataFrame:
    """``id``, ``digest``, ``at`` (number among the non-blank units), ``units`` (how many) and hashes ``w1``, ``w2`` of every window."""
    units = F.filter(F.transform(_units("text"), lambda u: F.rtrim(u["text"], F.lit(" \t\r"))), lambda t: F.ltrim(t, F.lit(" \t")) != "")
    hashes = F.transform(units, lambda t: F.struct(F.xxhash64(t).alias("a"), F.xxhash64(F.lit(1), t).alias("b"), _words(t).alias("words")))
    # inline() gives one row per text, and keeps the hashes from being worked out anew for every window.
    hashed = texts.where("id is not null").select("id", "digest", F.inline(F.array(F.struct(hashes.alias("hashes")))))
    n = F.size("hashes")

    def windows(count: int) -> Column:
        part = lambda i, field: [F.col("hashes")[i + k][field] for k in range(count)]
        starts = F.when(n >= count, F.sequence(F.lit(0), n - count)).otherwise(F.array().cast("array<int>"))
        if count < size:
            starts = F.filter(starts, lambda i: (n == count) | (sum(part(i, "words")) > LONG_WORDS))
        return F.transform(starts, lambda i: F.struct(i.alias("at"), F.lit(count).alias("units"), F.xxhash64(*part(i, "a")).alias("w1"), F.xxhash64(*part(i, "b")).alias("w2")))

    return hashed.select("id", "digest", F.inline(F.concat(*(windows(k) for k in range(1, size + 1)))))


def remove_repeated_passages(docs: DataFrame, size: int = WINDOW_UNITS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages removed from ``text_col``; all rows and columns stay.

    A passage is ``size`` or more units, units of over 50 words together, or a whole text of fewer units.
    Units match apart from white space at their end.  Blank lines are skipped when comparing; they go
    with the removed unit before them, or with the first unit.  A copy of a whole document keeps an empty text.
    Units that repeat within a document count as well.  Null and blank texts stay as they are, as do
    texts without an id.  Rows that repeat an id and a text are one document and get the same result.
    """
    texts = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    texts = texts.withColumn("digest", F.xxhash64("text"))
    windows = cut_lineage(_windows(texts, size))
    place = F.col("id").cast("decimal(38,0)") * F.lit(2**32).cast("decimal(10,0)") + F.col("at")
    first = windows.groupBy("w1", "w2").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    # Keyed by the complement of a hash, so that both sides are exchanged anew and hot windows can be split.
    later = (windows.withColumn("k", F.bitwise_not("w1")).join(first.select(F.bitwise_not("w1").alias("k"), "w2", "first"), ["k", "w2"])
             .where(place > F.col("first")).groupBy("id", "digest").agg(F.collect_set(F.struct("at", "units")).alias("found")))
    covered = F.flatten(F.transform("found", lambda w: F.sequence(w["at"], w["at"] + w["units"] - 1)))
    joined = texts.join(later.select("id", "digest", F.array_sort(F.array_distinct(covered)).alias("covered")), ["id", "digest"], "left")

    # Runs of units between covered ones.  inline() keeps each step from being worked out anew for every run.
    step = lambda rows, value, name: rows.select("*", F.inline(F.array(F.struct(value.alias(name)))))
    parts = step(joined.select("row", "text", "covered"), F.when(F.col("covered").isNotNull(), _units("text")), "units")
    shown = F.filter(F.transform("units", lambda u, i: F.when(F.trim(u["text"], F.lit(" \t\r")) != "", i)), lambda i: i.isNotNull())
    parts = step(parts, shown, "shown")
    n = F.size("shown")
    parts = step(parts, F.concat(F.array(F.lit(-1)), "covered", F.array(n)), "marks")

    def run(k: Column) -> Column:
        start, end = F.col("marks")[k] + 1, F.col("marks")[k + 1]
        a = F.when(start <= 0, 0).otherwise(F.col("shown")[start])
        b = F.when(end >= n, F.size("units")).otherwise(F.col("shown")[end])
        return F.when(start < end, F.slice("units", a + 1, b - a))

    runs = F.filter(F.transform(F.sequence(F.lit(0), F.size("marks") - 2), run), lambda r: r.isNotNull())
    parts = step(parts, F.when(F.col("covered").isNotNull(), F.flatten(runs)), "kept")
    same_line = lambda u, i: (i == 0) | (u["line"] == F.col("kept")[F.greatest(i - 1, F.lit(0))]["line"])
    kept = F.array_join(F.transform("kept", lambda u, i: F.concat(F.when(same_line(u, i), "").otherwise("\n"), u["text"])), "")
    clean = F.when(F.col("covered").isNull(), F.col("text")).otherwise(kept)
    return parts.select("row", clean.alias("clean")).select(
        *((F.col("clean") if c == text_col else F.col("row").getField(c)).alias(c) for c in docs.columns))


def passage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its text after removal of repeated passages, and how many characters went."""
    docs = read_table(spark, tables_dir, "documents")
    before = docs.select("doc_id", "text", F.length("text").alias("n_before"))
    return remove_repeated_passages(before).select("doc_id", "text", (F.col("n_before") - F.length("text")).alias("removed_chars"))
