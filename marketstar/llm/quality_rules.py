"""Rule-based quality filter: a table of thresholds compiled into Spark column expressions.

Every measure is a built-in function of the text, so the verdict is one
projection over the documents: no user function and no shuffle.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = "\t\n\x0b\x0c\r "
SYMBOLS = "#*$%&|<>"
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for was with are be this on not by from or have an as at "
    "der die das und ein eine ist nicht mit von zu den dem des im für auf sich auch "
    "le la les et un une est pas de des du en que qui dans pour par sur au avec "
    "el los las y es no una por con para del se su al lo como más"
).split()


class Rule(NamedTuple):
    """Keep a document only if `measure` lies within the bounds (both included; None: open)."""

    measure: str
    least: float | None
    most: float | None


RULES = (
    Rule("mean_word_length", 2.5, 12.0),
    Rule("symbols_per_word", None, 0.1),
    Rule("stop_word_ratio", 0.01, None),
    Rule("duplicate_line_ratio", None, 0.5),
)


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def text_measures(documents: DataFrame) -> DataFrame:
    """Counts and ratios of each text, beside the document's own columns.

    Words are runs without ASCII white space. ``n_repeat_words`` counts the
    words lying in a three-word window that occurs twice or more in the text.
    A null text measures like an empty one: every count and ratio is 0.

    The steps are separate projections because each array is read several
    times by the next one; Catalyst then computes it once per row.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    own = documents.columns
    split = documents.select(
        *own,
        F.array_remove(F.split(text, f"[{WHITE_SPACE}]+"), "").alias("_words"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "").alias("_lines"),
        (F.char_length(text) - F.regexp_count(text, F.lit(f"[{WHITE_SPACE}]"))).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
    )
    words, lines = F.col("_words"), F.col("_lines")
    counted = split.select(
        *own,
        "word_chars",
        "n_symbols",
        F.size(words).cast("long").alias("n_words"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.size(F.filter(words, lambda word: word.isin(STOP_WORDS))).alias("_stop_words"),
        F.when(
            F.size(words) >= 3,
            F.transform(
                F.sequence(F.lit(0), F.size(words) - 3),
                lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
            ),
        ).alias("_windows"),
    )
    windows = F.col("_windows")
    rest = [c for c in counted.columns if c != "_windows"]
    # Most texts repeat no window; only the others are sorted to find which.
    ordered = counted.select(
        *rest,
        F.when(
            F.size(F.array_distinct(windows)) < F.size(windows),
            F.sort_array(F.transform(windows, lambda window, i: F.struct(window.alias("window"), i.alias("at")))),
        ).alias("_ordered"),
    )
    order = F.col("_ordered")
    repeated = ordered.select(
        *rest,
        F.sort_array(
            F.transform(
                F.filter(
                    order,
                    lambda x, i: (x["window"] == F.get(order, i + 1)["window"])
                    | ((i > 0) & (x["window"] == F.get(order, i - 1)["window"])),
                ),
                lambda x: x["at"],
            )
        ).alias("_places"),
    )
    places = F.col("_places")
    covered = F.aggregate(
        F.transform(places, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - at, F.lit(3)))),
        F.lit(0).cast("long"),
        lambda total, n: total + n,
    )
    return repeated.select(
        *own,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_lines",
        "n_dup_lines",
        F.coalesce(covered, F.lit(0).cast("long")).alias("n_repeat_words"),
        _ratio(F.col("word_chars"), F.col("n_words")).alias("mean_word_length"),
        _ratio(F.col("n_symbols"), F.col("n_words")).alias("symbols_per_word"),
        _ratio(F.col("_stop_words"), F.col("n_words")).alias("stop_word_ratio"),
        _ratio(F.col("n_dup_lines"), F.col("n_lines")).alias("duplicate_line_ratio"),
    )


def compile_rules(rules: tuple[Rule, ...] = RULES) -> Column:
    """One boolean column that is true where every rule of the table holds."""
    bounds = [F.col(r.measure) >= r.least for r in rules if r.least is not None]
    bounds += [F.col(r.measure) <= r.most for r in rules if r.most is not None]
    return reduce(lambda a, b: a & b, bounds, F.lit(True))


def judge_quality(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The measures of each document with ``base_failed`` and the verdict ``kept``.

    ``base_failed``: fewer than 50 words, or over half of the words in repeated
    three-word windows. Such documents are never kept, the others are if every
    rule holds. Null and empty texts fail. The documents' other columns are
    dropped, so names there can't clash; repeated rows are judged one by one.
    """
    measured = text_measures(documents.select("doc_id", "text")).drop("text")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & compile_rules(rules))


def keep_good(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass, with the columns they came with."""
    own = documents.columns
    measured = text_measures(documents.select(F.struct(*own).alias("_document"), "text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    # A filter would be pushed below the projections and compute their arrays anew for every array element.
    # The row number, which Spark can't move, keeps it above them.
    judged = measured.select("_document", (~failed & compile_rules(rules)).alias("_kept"), F.monotonically_increasing_id().alias("_row"))
    return judged.where("_kept and _row >= 0").select("_document.*")
