"""Rule-based quality filter, built from SQL functions only.

Every document gets its word, symbol, repeated-line and repeated-phrase counts.
Documents that pass the base limits go through a cascade of rules that stops at
the first rejection. A sample decides the order of the rules: those that reject
most per second come first. The order changes the cost of a run, never a verdict.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
WINDOW = 3
SAMPLE_ROWS = 2000
TIMED_COPIES = 4

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class Rule:
    """A document is rejected where ``rejects`` is true; it may use the text and the counts."""

    name: str
    rejects: Column


def share_of_letters(pattern: str) -> Column:
    """Characters matching ``pattern`` per letter of the text."""
    kept = F.length(F.regexp_replace("text", f"[^{pattern}]", ""))
    return kept / F.greatest(F.lit(1), F.length(F.regexp_replace("text", r"\P{L}", "")))


def default_rules() -> list[Rule]:
    """Limits in common use for web text."""
    blank = r"\x20\x09-\x0D"
    without_letter = F.regexp_count("text", F.lit(rf"(?<![^{blank}])[^\p{{L}}{blank}]+(?![^{blank}])"))
    lines = F.size(F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_CHARACTER)))
    ellipses = F.size(F.filter(F.split("text", "\n"), lambda line: line.rlike(r"(\.\.\.|…)\s*$")))
    return [
        Rule("symbols", F.col("n_symbols") * 10 > F.col("n_words")),
        Rule("word_length", ~(F.col("word_chars") / F.col("n_words")).between(2, 15)),
        Rule("repeated_lines", F.col("n_dup_lines") * 10 > lines * 3),
        Rule("words_without_letters", without_letter * 10 > F.col("n_words") * 3),
        Rule("capitals", share_of_letters(r"\p{Lu}") > 0.5),
        Rule("ellipses", ellipses * 10 > lines * 3),
    ]


def count_features(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with the words of each text and its counts.

    Words are runs of characters other than blanks. ``n_repeat_words`` counts the
    words inside three-word windows that occur more than once in the text. Windows
    are compared as 64-bit hashes, sorted so that equal ones become neighbours.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    trimmed = F.btrim("text", F.lit(" \t\n\x0b\f\r"))
    base = docs.select(F.col("doc_id").cast("long"), text.alias("text")).select(
        "doc_id", "text", F.when(trimmed != "", F.split(trimmed, f"{BLANKS}+")).otherwise(
            F.array().cast("array<string>")).alias("words"))
    windows = F.when(F.size("words") >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size("words") - WINDOW),
        lambda at: F.xxhash64(*(F.get("words", at + step) for step in range(WINDOW))))).otherwise(
            F.array().cast("array<bigint>"))
    hashed = base.select("*", windows.alias("windows"))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = hashed.select("doc_id", "text", "words", F.when(repeats, F.array_sort(F.transform(
        "windows", lambda value, at: F.struct(value.alias("value"), at.alias("at"))))).alias("ordered"))

    def neighbour(at: Column, step: int) -> Column:
        return F.get("ordered", at + step)["value"]

    repeated = ordered.select("doc_id", "text", "words", F.array_sort(F.transform(F.filter(
        "ordered", lambda item, at: F.coalesce(item["value"] == neighbour(at, 1), F.lit(False))
        | F.coalesce(item["value"] == F.when(at > 0, neighbour(at, -1)), F.lit(False))),
        lambda item: item["at"])).alias("repeated"))
    covered = F.aggregate(F.transform("repeated", lambda start, at: F.least(
        F.lit(WINDOW), F.coalesce(F.get("repeated", at + 1) - start, F.lit(WINDOW)))),
        F.lit(0), lambda total, words: total + words)
    return repeated.select(
        "doc_id", "text", "words", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_CHARACTER)).alias("lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    ).withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")).drop("lines")


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT)


def draw_sample(docs: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` random rows of ``docs``, or all where there are fewer, spread over the executors."""
    total = docs.count()
    drawn = docs.sample(rows / total, seed=1) if total > rows else docs
    return drawn.repartition(docs.sparkSession.sparkContext.defaultParallelism)


def order_rules(sample: DataFrame, rules: list[Rule]) -> list[Rule]:
    """Rules by rejections per second on those rows of ``sample`` (text and counts) that pass the base limits.

    Each row is judged several times over, and the time of a rule that does nothing is
    taken off, so that a rule's own work decides and not the start of a job.
    """
    sample = sample.persist()  # the filter below would otherwise repeat all counts inside itself
    try:
        passing = sample.where(~base_failed())
        if not passing.count():
            return rules
        repeated = passing.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(TIMED_COPIES))))

        def measure(rejects: Column) -> tuple[float, float]:
            seconds = []
            for _ in range(2):
                began = time.perf_counter()
                rejected = repeated.agg(F.avg(rejects.cast("int"))).first()[0] or 0.0
                seconds.append(time.perf_counter() - began)
            return rejected, min(seconds)

        idle = measure(F.col("_copy") < 0)[1]
        gain = {}
        for rule in rules:
            rejected, seconds = measure(rule.rejects)
            gain[rule.name] = rejected / max(seconds - idle, 0.001)
        return sorted(rules, key=lambda rule: -gain[rule.name])
    finally:
        sample.unpersist()


def apply_rules(docs: DataFrame, rules: list[Rule] | None = None, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Counts and verdict of every row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns ``doc_id``, the five counts, ``base_failed`` and ``kept``. A null text
    counts as empty and fails; repeated rows are judged one by one; an empty table
    gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    ordered = order_rules(count_features(draw_sample(docs, sample_rows)), default_rules() if rules is None else rules)
    features = count_features(docs)
    passed = F.lit(True)
    for rule in reversed(ordered):
        passed = F.when(rule.rejects, False).otherwise(passed)
    return features.select("doc_id", *COUNTS, base_failed().alias("base_failed"),
                           F.when(base_failed(), False).otherwise(passed).alias("kept"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of every document."""
    return apply_rules(spark.read.parquet(f"{root}/documents.parquet"))
