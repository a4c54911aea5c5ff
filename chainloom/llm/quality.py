"""Quality rules as a cascade ordered by what each rule rejects for its cost.

Every rule is a column expression that is true for a document to reject. On
a sample, each rule's running time and share of rejections are measured. The
rules then form one CASE expression, the rule with most rejections per
second first, so a document is done at the first rule that rejects it. The
order decides only how soon that is, never which documents stay.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainloom.llm.text import BLANK, whole_text, words

SYMBOLS = "#*$%&|<>"
#: Rows whose texts the driver holds to order the rules, and how often each is judged for one timing.
SAMPLE_ROWS = 200
REPEATS = 5


def symbol_count(text: Column) -> Column:
    return F.char_length(F.regexp_replace(text, f"[^{SYMBOLS}]+", ""))


def written_lines(text: Column) -> Column:
    """The lines that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\f\r")) != "")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = written_lines(text)
    return F.size(lines) - F.size(F.array_distinct(lines))


def _windows(words: Column) -> Column:
    """A 64-bit hash of each three words in a row."""
    return F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)),
    )


def _covered(windows: Column) -> Column:
    """Words in those windows whose hash occurs more than once.

    Sorting the windows brings equal ones together. Of the repeated windows'
    positions, in order, each adds the words up to the next one, three at most.
    """
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # the lambda's argument is the sorted array, so it is sorted once
    repeated = F.flatten(F.transform(F.array(placed), lambda s: F.filter(
        F.transform(s, lambda x, n: F.when((F.get(s, n - 1)["h"] == x["h"]) | (F.get(s, n + 1)["h"] == x["h"]), x["i"])),
        lambda i: i.isNotNull(),
    )))
    return F.aggregate(
        F.array_sort(repeated),
        F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(i - a["last"], F.lit(3))).alias("n"), i.alias("last")),
        lambda a: a["n"],
    )


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the figures that the rules judge.

    n_words, word_chars (code points in words), n_symbols, n_dup_lines,
    n_repeat_words (words in three-word windows that the text holds twice or
    more). A null text counts as empty, for which all figures are 0.
    """
    split = docs.select("doc_id", whole_text().alias("text")).withColumn("words", words(F.col("text")))
    counted = split.withColumn("windows", _windows(F.col("words")))
    unique = F.size(F.array_distinct("windows")) == F.size("windows")
    return counted.select(
        "doc_id",
        "text",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        symbol_count(F.col("text")).cast("long").alias("n_symbols"),
        repeated_lines(F.col("text")).cast("long").alias("n_dup_lines"),
        F.when(unique, 0).otherwise(_covered(F.col("windows"))).cast("long").alias("n_repeat_words"),
    )


def base_failed() -> Column:
    """Too short, or more than half of it repeated; on the figures of ``measure``."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it stands there."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Words in three-word windows that the text holds twice or more."""
    unique = lambda windows: F.size(F.array_distinct(windows)) == F.size(windows)
    return _bound(_windows(words), lambda w: F.when(unique(w), 0).otherwise(_covered(w)))


def base_rules(text: Column) -> dict[str, Column]:
    """``base_failed`` as two rules on the text itself."""
    return {
        "few words": F.size(words(text)) < 50,
        "repeated words": _bound(words(text), lambda w: 100 * repeated_words(w) > 50 * F.size(w)),
    }


def default_rules(text: Column) -> dict[str, Column]:
    """Rules for prose, by name, each true for a text to reject."""
    length = F.greatest(F.char_length(text), F.lit(1))
    share = lambda pattern: F.char_length(F.regexp_replace(text, pattern, "")) / length
    lines = F.greatest(F.size(written_lines(text)), F.lit(1))
    return {
        "symbols": symbol_count(text) / length > 0.05,
        "capitals": share(r"\P{Lu}+") > 0.4,
        "exclamation": share("[^!]+") > 0.05,
        "repeated lines": repeated_lines(text) / lines > 0.5,
        "long words": F.char_length(text) > 40 * (F.size(F.split(text, BLANK + "+"))),
        "few letters": share(r"\P{L}+") < 0.4,
    }


def order_rules(docs: DataFrame, rules: dict[str, Column], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """The rules' names, the one that rejects most per second first.

    The driver takes ``sample_rows`` texts, judges them by each rule alone
    and times that, less the time of a rule that does nothing.
    """
    sample = docs.sparkSession.createDataFrame(docs.select("text").take(sample_rows), "text string").coalesce(1)
    sample = sample.select("text", F.explode(F.sequence(F.lit(1), F.lit(REPEATS))).alias("n"))

    def judged(rule: Column) -> tuple[float, int]:
        count = sample.agg(F.count_if(rule))
        took, rejected = [], 0
        for _ in range(2):  # the first run also compiles the rule
            began = time.perf_counter()
            rejected = count.first()[0]
            took.append(time.perf_counter() - began)
        return min(took), rejected

    idle, _ = judged(F.length("text") < 0)
    worth = {}
    for name, rule in rules.items():
        took, rejected = judged(rule)
        worth[name] = rejected / max(took - idle, 1e-4)
    return sorted(rules, key=worth.get, reverse=True)


def first_rejection(docs: DataFrame, rules: dict[str, Column]) -> Column:
    """The name of the first rule, in measured order, that rejects a text; null for texts that pass."""
    verdict = F.lit(None).cast("string")
    for name in reversed(order_rules(docs, rules)):
        verdict = F.when(rules[name], name).otherwise(verdict)
    return verdict


def judge(docs: DataFrame) -> DataFrame:
    """One row per document: its figures, ``base_failed`` and ``kept``.

    Repeated rows are judged each for itself, an empty table gives an empty
    result, and columns other than ``doc_id`` and ``text`` are not read.
    """
    texts = docs.select(whole_text().alias("text"))
    verdict = first_rejection(texts, default_rules(F.col("text")))
    return (
        measure(docs)
        .withColumn("base_failed", base_failed())
        .withColumn("kept", F.when(F.col("base_failed"), False).otherwise(verdict.isNull()))
        .drop("text")
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that ``judge`` would keep, with all their columns; each row is judged for itself, whatever its ``doc_id``.

    No figures are needed here, so length and repetition are rules of the
    cascade like the others.
    """
    text = whole_text()
    verdict = first_rejection(docs.select(text.alias("text")), base_rules(text) | default_rules(text))
    return docs.where(verdict.isNull())
