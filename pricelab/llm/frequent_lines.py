"""Rules on single texts and on lines that many texts of a host share, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelab.llm.text import WORD, bind, join_hot

SPACE = r"[\x20\x09-\x0D]+"
MOST_TEXTS = 20
LEAST_LEFT_PERCENT = 50


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more."""
    last = F.size(words) - 3
    windows = F.when(last >= 0, F.array_sort(F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.struct(
        F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("window"), i.alias("at")))))
    again = lambda w: F.filter(w, lambda x, j: F.coalesce(F.get(w, j - 1)["window"] == x["window"], F.lit(False))
                               | F.coalesce(F.get(w, j + 1)["window"] == x["window"], F.lit(False)))
    spots = bind(windows, lambda w: F.flatten(F.transform(again(w), lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2))))
    return F.coalesce(F.size(F.array_distinct(spots)), F.lit(0))


def text_rules(text: Column) -> Column:
    """Counts of words, their characters, symbols, repeated lines and repeated words of a text; all 0 for null."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return F.struct(
        bind(_words(text), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeated_words(w).cast("long").alias("n_repeat_words"))).alias("words"),
        F.length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))


def _line_key(host: Column, line: Column) -> Column:
    """Hash of a host and a line without case, digits and spacing."""
    return F.xxhash64(host, F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), r"\d+", "0"), SPACE, " ")))


def mark_frequent_lines(docs: DataFrame, host: str = "source") -> DataFrame:
    """(row, frequent): for texts that hold them, keys and word counts of lines in more than ``MOST_TEXTS`` texts of a host.

    ``row`` is the hash of host and text. Equal texts count once, so plain copies
    do not make their lines frequent. Lines without words are left out.
    """
    rows = docs.where("text is not null").select(F.xxhash64(host, "text").alias("row"), F.col(host).alias("host"), "text")
    lines = (rows.select("row", "host", F.explode(F.split("text", "\n")).alias("line")).where(F.col("line").rlike(WORD))
             .select("row", _line_key(F.col("host"), F.col("line")).alias("key"), F.size(_words(F.col("line"))).alias("words"))
             .groupBy("row", "key").agg(F.max("words").alias("words")))
    common = lines.groupBy("key").agg(F.count("*").alias("texts")).where(F.col("texts") > MOST_TEXTS).select("key")
    return join_hot(lines, common, "key", spread="row", how="inner").groupBy("row").agg(F.collect_list("key").alias("frequent"))


def apply_line_rules(docs: DataFrame, host: str = "source") -> DataFrame:
    """Counts, verdicts and the text without frequent lines, for every row of ``docs``.

    A text fails the base rules with fewer than 50 words or more than half of them
    in repeated windows. It is depleted when less than ``LEAST_LEFT_PERCENT`` of
    its words are left. Null and empty texts fail. Repeated rows are all returned.
    """
    rows = docs.select("doc_id", "text", F.col(host).alias("host"), F.xxhash64(host, "text").alias("row"), text_rules(F.col("text")).alias("rules"))
    joined = rows.join(mark_frequent_lines(docs, host), "row", "left")
    left = F.array_join(F.filter(F.split("text", "\n"), lambda line: ~F.array_contains(F.col("frequent"), _line_key(F.col("host"), line))), "\n")
    cleaned = F.when(F.col("frequent").isNull(), F.col("text")).otherwise(left)
    n, again = F.col("rules.words.n_words"), F.col("rules.words.n_repeat_words")
    out = joined.select("doc_id", n.alias("n_words"), "rules.word_chars", "rules.n_symbols", "rules.n_dup_lines", again.alias("n_repeat_words"),
                        ((n < 50) | (100 * again > 50 * n)).alias("base_failed"), F.when(F.col("frequent").isNull(), n)
                        .otherwise(F.size(_words(cleaned))).cast("long").alias("words_left"), cleaned.alias("text"))
    return out.withColumn("kept", ~F.col("base_failed") & (100 * F.col("words_left") >= LEAST_LEFT_PERCENT * F.col("n_words")))
