"""Quality rules learned as a decision list.

A few statistics of each text are measured with column functions. From those
of labelled documents, sequential covering learns rules such as "over 40 % of
the words repeat and there are more than 12 symbols per 100 words": a rule
grows by the threshold that best separates poor documents from good ones, is
pruned on documents it has not seen, and takes the documents it covers away
before the next one is learned. The rules become one ordered Spark conditional
expression, which shows why a document was rejected.

Defined results: a null or empty text has zero words and fails the base rules.
Without labelled documents, or with labels of one kind only, there are no
learned rules and the base rules decide alone. Rows with a repeated id are
judged row by row. An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.shared import WHITE_SPACE, bounded_sample
from fundlens.sources.tables import read_table

TRAINING_DOCUMENTS = 20_000
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3
THRESHOLDS = 64  # values tried for each statistic
MOST_CONDITIONS = 3
LEAST_COVERED = 5
LEAST_PRECISION = 0.9


class Condition(NamedTuple):
    """A statistic that must lie above a threshold, or not above it."""

    statistic: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.statistic)
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks")


def _repeated_words(words: Column) -> Column:
    """How many words lie in windows of three that the text holds twice or
    more. Only texts with such a window sort their windows by content."""
    places = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)
    windows = F.transform(places, lambda k: F.xxhash64(*(F.element_at(words, k + n) for n in range(REPEAT_WINDOW))))

    def count(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda x, k: F.struct(x.alias("window"), k.alias("place"))))
        return F.element_at(F.transform(F.array(placed), covered), 1)

    def covered(placed: Column) -> Column:
        def same(x: Column, k: Column) -> Column:
            before, after = F.get(placed, k - 1)["window"], F.get(placed, k + 1)["window"]
            return F.coalesce(x["window"] == before, F.lit(False)) | F.coalesce(x["window"] == after, F.lit(False))

        found = F.sort_array(F.transform(F.filter(placed, same), lambda x: x["place"]))
        # Each window adds the words that the one before it does not have.
        start = F.struct(F.lit(0).alias("count"), F.lit(-REPEAT_WINDOW).alias("last"))
        add = lambda sofar, place: F.struct(
            (sofar["count"] + F.least(F.lit(REPEAT_WINDOW), place - sofar["last"])).alias("count"), place.alias("last")
        )
        return F.aggregate(found, start, add, lambda sofar: sofar["count"])

    repeats = F.transform(F.array(windows), lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), count(w)).otherwise(0))
    return F.when(F.size(words) > REPEAT_WINDOW, F.element_at(repeats, 1)).otherwise(0)


def measure_texts(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, document (the whole row) and the counts of each text. n_marks:
    exclamation and question marks."""
    rows = documents.select(
        F.col(id_col).alias("id"), F.struct("*").alias("document"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    trimmed = F.btrim("text", F.lit(WHITE_SPACE))
    rows = rows.withColumn("words", F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+")))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": F.element_at(F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x))), 1),
        "n_repeat_words": F.element_at(F.transform(F.array("words"), _repeated_words), 1),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_marks": F.regexp_count("text", F.lit("[!?]")),
    }
    return rows.select("id", "document", *(value.cast("long").alias(name) for name, value in counts.items()))


def with_statistics(measured: DataFrame) -> DataFrame:
    """Add what the learned rules look at: counts for each 100 words or characters."""
    words, characters = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return measured.withColumns(
        {
            "word_length": F.col("word_chars") / words,
            "symbols_percent": 100 * F.col("n_symbols") / words,
            "repeated_percent": 100 * F.col("n_repeat_words") / words,
            "dup_lines_percent": 100 * F.col("n_dup_lines") / words,
            "capitals_percent": 100 * F.col("n_capitals") / characters,
            "marks_percent": 100 * F.col("n_marks") / words,
        }
    )


STATISTICS = ("word_length", "symbols_percent", "repeated_percent", "dup_lines_percent", "capitals_percent", "marks_percent")


def _holds(rule: Rule, values: np.ndarray) -> np.ndarray:
    kept = np.ones(len(values), bool)
    for name, above, threshold in rule:
        column = values[:, STATISTICS.index(name)]
        kept &= column > threshold if above else column <= threshold
    return kept


def _grown(values: np.ndarray, poor: np.ndarray) -> Rule:
    """Add the threshold with the largest information gain, again and again."""
    rule, inside = (), np.ones(len(values), bool)
    while len(rule) < MOST_CONDITIONS and poor[inside].mean() < 1:
        base, best = np.log2(poor[inside].mean()), (0.0, None)
        for k, name in enumerate(STATISTICS):
            column = values[inside, k]
            # Half way to the next value, so that a rule keeps clear of good documents.
            every = np.unique(column)
            tried = np.unique(np.searchsorted(every, np.quantile(column, np.linspace(0, 1, THRESHOLDS), method="lower")))
            tried = tried[tried + 1 < len(every)]
            for threshold in (every[tried] + every[tried + 1]) / 2:
                over = column > threshold
                for above, part in ((True, over), (False, ~over)):
                    hits = poor[inside][part].sum()
                    if hits >= LEAST_COVERED:
                        best = max(best, (hits * (np.log2(hits / part.sum()) - base), Condition(name, above, float(threshold))), key=lambda x: x[0])
        if best[1] is None:
            break
        rule += (best[1],)
        inside &= _holds(rule[-1:], values)
    return rule


def learn_rules(values: np.ndarray, poor: np.ndarray) -> list[Rule]:
    """An ordered list of rules that find poor documents. values: a row of
    STATISTICS for each document. Every third document only tests rules."""
    rules: list[Rule] = []
    tests = np.arange(len(values)) % 3 == 2
    while (poor & ~tests).sum() >= LEAST_COVERED:
        rule = _grown(values[~tests], poor[~tests])

        def worth(length: int) -> float:
            covered = poor[tests][_holds(rule[:length], values[tests])]
            return (2 * covered.sum() - len(covered)) / max(1, len(covered))

        rule = rule[: max(range(1, len(rule) + 1), key=worth, default=0)]
        covered = _holds(rule, values)
        # One more good document than seen, so that small rules need proof.
        if not rule or poor[covered].sum() / (covered.sum() + 1) < LEAST_PRECISION:
            break
        rules.append(rule)
        values, poor, tests = values[~covered], poor[~covered], tests[~covered]
    return rules


def rejecting_rule(rules: list[Rule]) -> Column:
    """The text of the first rule that holds, or null."""
    found = F.lit(None).cast("string")
    for rule in reversed(rules):
        holds = F.lit(True)
        for condition in rule:
            holds &= condition.column()
        text = " and ".join(f"{c.statistic} {'>' if c.above else '<='} {c.threshold:.4g}" for c in rule)
        found = F.when(holds, F.lit(text)).otherwise(found)
    return found


def with_base_rules(measured: DataFrame) -> DataFrame:
    """Add base_failed: too few words, or too many of them repeated."""
    repeated = F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED_PERCENT
    return measured.withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | repeated)


def judge_quality(
    documents: DataFrame,
    examples: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    sample: int = TRAINING_DOCUMENTS,
) -> DataFrame:
    """One row per document: id, document (the whole row), its counts and
    statistics, base_failed, rule (the learned rule that rejects it, or null)
    and kept. Rules are learned from examples, documents whose ids have a
    label: 1 for good and 0 for poor. So many of them at most are used."""
    chosen = labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("label_id")).agg(F.min(label_col).alias("label"))
    chosen = bounded_sample(chosen, "label_id", sample)
    texts = examples.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, F.col("id") == F.col("label_id"))
    training = with_statistics(with_base_rules(measure_texts(texts, "id", "text"))).where(~F.col("base_failed"))
    rows = training.select("id", "document.label", *STATISTICS).collect()
    rows.sort(key=lambda row: zlib.crc32(str(row.id).encode()))
    rows = np.array([tuple(row)[1:] for row in rows], float)
    rules = learn_rules(rows[:, 1:], rows[:, 0] == 0) if len(rows) else []
    judged = with_statistics(with_base_rules(measure_texts(documents, id_col, text_col)))
    return judged.withColumn("rule", rejecting_rule(rules)).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def judge_corpus_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts and whether it is good enough to keep."""
    documents = read_table(spark, data_dir, "documents")
    judged = judge_quality(documents, documents, read_table(spark, data_dir, "labels"))
    return judged.select(F.col("id").alias("doc_id"), *COUNTS[:5], "base_failed", "kept", "rule")
