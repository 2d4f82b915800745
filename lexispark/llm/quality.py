"""Quality rules: text statistics, fixed limits, and a decision list learned from labels.

The list is an ordered set of conjunctions of thresholds, such as ``symbols per word > 0.4``. It is
learned by sequential covering: grow a rule on two thirds of the labelled rows, prune it on the
rest, take away what it covers, repeat. It is applied as one Spark conditional expression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexispark.llm.common import in_words, mix64, pieces, runs, text_bytes, windows

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_distinct"]
# What rules test: SQL over the counts, so that learning and applying share one definition.
FEATURES = {
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "distinct_share": "n_distinct / greatest(n_words, 1)",
    "words": "n_words",
}


def _repeats(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks the items whose key occurs twice or more, and those equal to an earlier one."""
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    twice, later = np.zeros(len(key), bool), np.zeros(len(key), bool)
    later[order[1:][same]] = True
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    return twice, later


def count_text(raw: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """The COUNTS of every row of a text buffer."""
    n = len(at) - 1
    if not len(raw):
        return [np.zeros(n, np.int64) for _ in COUNTS]
    inside = in_words(raw)
    per_row = lambda rows: np.bincount(rows, minlength=n)
    byte_sum = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[at])
    own = lambda hashes, rows: mix64(hashes + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))

    starts, _, word, row = runs(raw, at, inside)
    _, new_word = _repeats(own(word, row))
    line_start, line_end, line, line_row = runs(raw, at, raw != 10)
    filled = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    _, again = _repeats(own(line[filled], line_row[filled]))
    window, first = windows(word, row, REPEAT_WINDOW)
    twice, _ = _repeats(own(window, row[first]))
    cover = np.zeros(len(word) + 1, np.int64)
    np.add.at(cover, first[twice], 1)
    np.add.at(cover, first[twice] + REPEAT_WINDOW, -1)
    covered = np.cumsum(cover[:-1]) > 0
    return [per_row(row), byte_sum(inside & ((raw & 0xC0) != 0x80)),
            byte_sum(np.isin(raw, np.frombuffer(SYMBOLS, np.uint8))), per_row(line_row[filled][again]),
            per_row(row[covered]), byte_sum((raw >= 65) & (raw <= 90)), per_row(row[~new_word])]


def text_statistics(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` of every row with its COUNTS, each a long.

    Words lie between ASCII white space. n_words; word_chars: code points in words; n_symbols:
    characters of ``#*$%&|<>``; n_dup_lines: lines with a word that equal an earlier line of the
    text; n_repeat_words: words in 8-word windows that occur twice or more; n_upper: letters A to
    Z; n_distinct: different words. Null and empty texts have zeros.
    """
    rows = docs.select(*[F.col(c).alias(f"_{i}") for i, c in enumerate(keep)], F.col(text_col).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "_text"):
                counts = count_text(*text_bytes(part["_text"]))
                yield pa.RecordBatch.from_arrays(
                    part.columns[:-1] + [pa.array(c, pa.int64()) for c in counts], part.schema.names[:-1] + COUNTS)

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    out = rows.mapInArrow(run, schema + "".join(f", {c} long" for c in COUNTS))
    return out.toDF(*keep, *COUNTS)


@dataclass(frozen=True)
class Condition:
    """One threshold test on a feature."""

    feature: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        x = table[self.feature]
        return x > self.threshold if self.above else x <= self.threshold

    def sql(self) -> str:
        return f"({FEATURES[self.feature]}) {'>' if self.above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]


def _covers(rule: Rule, table: dict[str, np.ndarray], n: int) -> np.ndarray:
    hit = np.ones(n, bool)
    for condition in rule:
        hit &= condition.holds(table)
    return hit


def _grow(table: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Add the condition with the highest information gain until no good row is covered."""
    rule: Rule = ()
    hit = np.ones(len(bad), bool)
    while bad[hit].any() and not bad[hit].all():
        p, n = bad[hit].sum(), (~bad[hit]).sum()
        best = (1e-9, None)
        for feature in FEATURES:
            x, y = table[feature][hit], bad[hit]
            order = np.argsort(x, kind="stable")
            x, below = x[order], np.cumsum(y[order])
            cut = np.flatnonzero(x[1:] > x[:-1])
            for above in (True, False):
                pos = p - below[cut] if above else below[cut]
                rows = len(x) - cut - 1 if above else cut + 1
                gain = pos * (np.log(np.maximum(pos, 1e-9) / rows) - np.log(p / (p + n)))
                if len(gain) and gain.max() > best[0]:
                    i = cut[int(gain.argmax())]
                    best = (gain.max(), Condition(feature, above, float((x[i] + x[i + 1]) / 2)))
        if best[1] is None:
            break
        rule += (best[1],)
        hit &= best[1].holds(table)
    return rule


def learn_rules(labelled: DataFrame, min_precision: float = 0.9, max_rules: int = 32) -> list[Rule]:
    """Learn rules that reject low-quality texts from a bounded table of text and label.

    Label 0 means low quality. A rule is kept while at least ``min_precision`` of the rows that it
    covers are of low quality, on the growing and on the pruning rows alike. One-sided or missing
    labels give no rules, so every text is kept.
    """
    counts = text_statistics(labelled, ["label"])
    data = counts.selectExpr("label", *[f"double({sql}) AS {name}" for name, sql in FEATURES.items()]).toPandas()
    data = data.sort_values([*FEATURES, "label"], kind="stable").reset_index(drop=True)
    bad, fold = data["label"].to_numpy() == 0, np.arange(len(data)) % 3 == 2
    table = {f: data[f].to_numpy(float) for f in FEATURES}
    left, rules = np.ones(len(data), bool), []
    while len(rules) < max_rules:
        grow, prune = left & ~fold, left & fold
        part = {f: x[grow] for f, x in table.items()}
        rule = _grow(part, bad[grow])
        if not rule:
            break

        def worth(r: Rule) -> float:
            hit = _covers(r, table, len(bad)) & prune
            return (bad[hit].sum() - (~bad[hit]).sum()) / max(hit.sum(), 1)

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        hit = _covers(rule, table, len(bad)) & left
        if any(not (hit & part).any() or bad[hit & part].mean() < min_precision for part in (grow, prune)):
            break
        rules.append(rule)
        left &= ~hit
    return rules


def keeps(rules: list[Rule]) -> Column:
    """The decision list as one conditional expression over the COUNTS: false where a rule rejects."""
    verdict = None
    for rule in rules:
        test = F.expr(" AND ".join(c.sql() for c in rule))
        verdict = F.when(test, F.lit(False)) if verdict is None else verdict.when(test, F.lit(False))
    return F.lit(True) if verdict is None else verdict.otherwise(F.lit(True))


def judge_quality(docs: DataFrame, rules: list[Rule], id_col: str = "doc_id", text_col: str = "text",
                  min_words: int = 20, max_repeat_percent: int = 30) -> DataFrame:
    """One row per document: its id, its COUNTS, base_failed and kept.

    base_failed: fewer than ``min_words`` words, or more than ``max_repeat_percent`` of them in
    repeated windows. kept is false for those and for what ``rules`` reject. Null and empty texts
    fail; repeated rows get equal verdicts; other columns are ignored.
    """
    counts = text_statistics(docs, [id_col], text_col).withColumnRenamed(id_col, "doc_id")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return counts.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & keeps(rules))
