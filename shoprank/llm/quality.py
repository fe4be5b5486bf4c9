"""Rule-based quality filter, run as a short-circuit cascade.

Each document gets a few whole-text statistics. A base test on them comes
first; the documents that pass it go through further rules until one rejects
them. The rules' order is chosen from a small sample: each rule is timed and
its rejections are counted there, and the rules that reject most for their cost
run first. The order decides only how much work is done: a document is kept if
no rule rejects it, so every order gives the same verdicts.

Everything is built-in Spark functions over single rows: no shuffle, no Python.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoprank.llm.text import boxed, unboxed

SPACES = r"[\x20\x09-\x0D]+"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """`rejects` is SQL over the statistics, `_text`, `_words` and `_lines`."""

    name: str
    rejects: str


RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words"),
    Rule("repeated_lines", "n_dup_lines > 0.5 * size(_lines)"),
    Rule("word_length", "word_chars < 2.5 * n_words OR word_chars > 15 * n_words"),
    Rule("capitals", r"regexp_count(_text, r'\p{Lu}') > 0.5 * word_chars"),
    Rule("words_without_letters", r"size(filter(_words, w -> NOT w RLIKE r'\p{L}')) > 0.3 * n_words"),
)


def _repeated_words() -> Column:
    """Words that lie in a three-word window which the text holds twice or more.

    `_ordered` has the window hashes in order, each with the window's place; it is null if the
    count of distinct hashes shows that no window repeats. Neighbours with equal hashes are
    repeated windows.
    """
    ordered = F.col("_ordered")
    same = lambda w, i: F.coalesce(w["hash"] == F.get(ordered, i)["hash"], F.lit(False))
    places = F.sort_array(F.transform(F.filter(ordered, lambda w, i: same(w, i + 1) | same(w, i - 1)), lambda w: w["place"]))
    start = F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last"))
    covered = F.aggregate(
        places, start,
        lambda seen, at: F.struct((seen["words"] + F.least(F.lit(3), at - seen["last"])).alias("words"), at.alias("last")),
        lambda seen: seen["words"])
    return F.coalesce(covered, F.lit(0)).cast("long")


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with the statistics and the helper columns that rules may use."""
    words, lines = F.col("_words"), F.col("_lines")
    hashed = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                         lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    numbered = F.transform(F.col("_windows"), lambda h, i: F.struct(h.alias("hash"), i.alias("place")))
    repeats = F.size(F.array_distinct(F.col("_windows"))) < F.size(F.col("_windows"))
    statistics = {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": F.regexp_count("_text", F.lit("[#*$%&|<>]")).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": _repeated_words(),
        "_text": F.col("_text"), "_words": words, "_lines": lines}
    # A filter on columns made by a generator is not pushed below it. Without
    # that, Spark would put the whole computation into the filter, many times over.
    found = F.inline(F.array(F.struct(*[c.alias(name) for name, c in statistics.items()])))
    return (docs.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
            .withColumn("_words", F.array_remove(F.split("_text", SPACES), ""))
            .withColumn("_lines", F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
            .withColumn("_windows", hashed)
            .withColumn("_ordered", F.when(repeats, F.sort_array(numbered)))
            .select(*[F.col(f"`{c}`") for c in docs.columns if c not in statistics], found)
            .withColumn("base_failed", (F.col("n_words") < 50)
                        | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))))


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text",
                sample_rows: int = 2000) -> list[Rule]:
    """`rules` by rejected rows per second of evaluation, measured on those of about
    `sample_rows` random rows that pass the base test. Every task draws its own share."""
    share = min(1.0, sample_rows / max(1, docs.count()))
    sample = with_statistics(docs.select(F.col(f"`{text}`").alias("text")).sample(share, seed=1), "text").where("NOT base_failed").cache()

    def run(condition: str) -> tuple[int, float]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(F.expr(condition))).first()[0]
        return rejected, time.perf_counter() - began

    try:
        run("n_words > 0")  # fills the cache
        _, idle = run("n_words > 0")
        worth = {}
        for rule in rules:
            rejected, seconds = run(rule.rejects)
            worth[rule.name] = rejected / max(seconds - idle, 1e-3)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda rule: -worth[rule.name])


def judge_quality(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """`docs` with the statistics, `base_failed` and `kept`.

    A null or empty text has no words, fails the base test and is not kept.
    Columns that already bear a result's name are replaced.
    """
    verdict = F.when(F.col("base_failed"), False)
    for rule in order_rules(docs, rules, text):
        verdict = verdict.when(F.expr(rule.rejects), False)
    found = with_statistics(boxed(docs, text)).withColumn("kept", verdict.otherwise(True))
    return unboxed(found, docs, [*STATISTICS, "base_failed", "kept"], text)
