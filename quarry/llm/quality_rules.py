"""Quality rules learned from labelled documents: an ordered list of threshold conjunctions.

Sequential covering: a rule grows condition by condition while it singles out poor
documents better, is pruned on documents that it wasn't grown on, and takes what it
covers out of the way of the next one. The list becomes one Spark conditional
expression over text statistics, which people can read and edit.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.labelled import labelled_sample
from quarry.llm.staging import free_name, ready_workers, staged

STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_capitals long, n_marks long"
BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = re.compile(r"[#*$%&|<>]")
CAPITALS = re.compile(r"[A-Z\u00C0-\u00D6\u00D8-\u00DE]")
MARKS = re.compile(r"[!?;:=+~^{}\[\]\\/]")

#: What rules may test, from the struct of statistics. Ratios, so that length alone decides little.
FEATURES: dict[str, Callable[[Column], Column]] = {
    "symbols_per_word": lambda s: s["n_symbols"] / F.greatest(s["n_words"], F.lit(1)),
    "marks_per_word": lambda s: s["n_marks"] / F.greatest(s["n_words"], F.lit(1)),
    "capitals_share": lambda s: s["n_capitals"] / F.greatest(s["word_chars"], F.lit(1)),
    "word_length": lambda s: s["word_chars"] / F.greatest(s["n_words"], F.lit(1)),
    "repeated_share": lambda s: s["n_repeat_words"] / F.greatest(s["n_words"], F.lit(1)),
    "repeated_lines": lambda s: s["n_dup_lines"].cast("double"),
}
#: Labelled documents that a list is learned from at most.
SAMPLE_ROWS = 50_000
MAX_RULES, MAX_CONDITIONS, MIN_PRECISION, MIN_COVERED = 20, 4, 0.9, 5


def repeated_words(words: list[bytes]) -> int:
    """Words inside runs of three that occur twice or more, the first occurrence included."""
    runs = list(zip(words, words[1:], words[2:], strict=False))
    times = Counter(runs)
    if len(times) == len(runs):
        return 0
    count, covered = 0, 0  # covered: words before this place are counted
    for at, run in enumerate(runs):
        if times[run] > 1:
            count += at + 3 - max(at, covered)
            covered = at + 3
    return count


def statistics_of(text: str | None) -> tuple[int, ...]:
    """The values named in ``STATISTICS``; null counts as an empty text."""
    text = text or ""
    words = text.encode(errors="replace").split()
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        len(SYMBOLS.findall(text)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(CAPITALS.findall(text)),
        len(MARKS.findall(text)),
    )


def text_statistics(text: Column) -> Column:
    """Struct of the statistics of each text."""
    names = [x.split()[0] for x in STATISTICS.split(", ")]

    @F.pandas_udf(STATISTICS)
    def counted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([statistics_of(x) for x in texts], columns=names, dtype="int64")

    return counted(text)


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, table: pd.DataFrame) -> np.ndarray:
        values = table[self.feature].to_numpy()
        return values > self.threshold if self.above else values <= self.threshold

    def expression(self, statistics: Column) -> Column:
        value = FEATURES[self.feature](statistics)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _covered(rule: Rule, table: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([np.ones(len(table), bool), *(c.holds(table) for c in rule)])


def _precision(rule: Rule, table: pd.DataFrame) -> float:
    poor = table["poor"].to_numpy()[_covered(rule, table)]
    return (poor.sum() + 1) / (len(poor) + 2)


def grow_rule(table: pd.DataFrame) -> Rule:
    """Add the condition with the best information gain until only poor documents are covered."""
    rule: Rule = ()
    while len(rule) < MAX_CONDITIONS and len(table) and not table["poor"].all():
        poor = table["poor"].to_numpy()
        start, best, gain = np.log2((poor.sum() + 1) / (len(poor) + 2)), None, 1e-9
        for feature in FEATURES:
            values = table[feature].to_numpy()
            levels = np.unique(np.quantile(values, np.linspace(0, 1, 65)))
            for threshold in (levels[:-1] + levels[1:]) / 2:
                for above in (True, False):
                    inside = values > threshold if above else values <= threshold
                    hits = poor[inside].sum()
                    found = hits * (np.log2((hits + 1) / (inside.sum() + 2)) - start)
                    if found > gain:
                        best, gain = Condition(feature, above, float(threshold)), found
        if best is None:
            break
        rule, table = (*rule, best), table[best.holds(table)]
    return rule


def learn_rules(table: pd.DataFrame) -> list[Rule]:
    """Rules that single out rows with ``poor`` set, best first; none where no rule is precise enough."""
    held = np.arange(len(table)) % 3 == 2  # rows come in hashed order
    grown, pruned = table[~held], table[held]
    rules: list[Rule] = []
    while len(rules) < MAX_RULES and grown["poor"].any():
        rule = grow_rule(grown)
        if not rule:
            break
        rule = max((rule[:n] for n in range(len(rule), 0, -1)), key=lambda r: _precision(r, pruned))
        inside = _covered(rule, pruned)
        if inside.sum() < MIN_COVERED or pruned["poor"][inside].mean() < MIN_PRECISION:
            break
        rules.append(rule)
        grown, pruned = grown[~_covered(rule, grown)], pruned[~inside]
    return rules


def rejected_by(rules: list[Rule], statistics: Column) -> Column:
    """Number, from 1, of the first rule that rejects a row, or null; one ordered conditional."""
    found = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        fits = F.lit(True)
        for condition in rule:
            fits &= condition.expression(statistics)
        found = F.when(fits, number).otherwise(found)
    return found


def base_failed(statistics: Column) -> Column:
    """Fewer than 50 words, or over half of them in repeated runs of three."""
    return (statistics["n_words"] < 50) | (statistics["n_repeat_words"] * 100 > statistics["n_words"] * 50)


def fit_quality_rules(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> list[Rule]:
    """Learn from up to ``SAMPLE_ROWS`` documents labelled with quality 0 or 1.

    The labelled documents are stored first, so that only their statistics are computed.
    Documents that fail the base rules teach nothing. Without labels the list is empty.
    """
    ready_workers(documents.sparkSession)
    sample = staged(labelled_sample(documents, labels, "quality", SAMPLE_ROWS, id_col, text_col), "labelled")
    statistics = F.col("statistics")
    table = sample.select(text_statistics(F.col("text")).alias("statistics"), (F.col("label") == 0).alias("poor"))
    features = [value(statistics).alias(name) for name, value in FEATURES.items()]
    rows = table.select(*features, "poor", base_failed(statistics).alias("failed")).limit(SAMPLE_ROWS)  # ids may repeat
    rows = rows.withColumn("place", F.xxhash64(*FEATURES)).toPandas()
    return learn_rules(rows[~rows["failed"]].sort_values(["place", *FEATURES, "poor"], ignore_index=True))


def judge_quality(documents: DataFrame, rules: list[Rule], text_col: str = "text") -> tuple[DataFrame, str]:
    """Add one struct column, and return its name: the statistics, base_failed, rule and kept.

    rule is the number of the first learned rule that rejects the document, else null; a
    document is kept if neither the base rules nor a learned one reject it. A null or
    empty text has no words, which fails the base rules. All other columns stay.
    """
    ready_workers(documents.sparkSession)
    name = free_name(documents, "quality_verdict")
    statistics = F.col(name)
    judged = documents.withColumn(name, text_statistics(F.col(text_col)))
    failed, rule = base_failed(statistics), rejected_by(rules, statistics)
    verdict = F.struct(
        *(statistics[x.split()[0]].alias(x.split()[0]) for x in STATISTICS.split(", ")),
        failed.alias("base_failed"), rule.alias("rule"), (~failed & rule.isNull()).alias("kept"),
    )
    return judged.withColumn(name, verdict), name
