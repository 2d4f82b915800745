"""Toxicity scores from a weighted lexicon that is learned from labelled documents.

Texts are folded first: lower case, look-alike letters and digits written for letters become the
plain letter. The lexicon holds word beginnings, so that inflected and compounded forms match,
and one Aho-Corasick pass over the folded text finds them all. Phrases around a match that are at
least as common in clean documents are exceptions: what they cover does not count. The summed weights are normalised by the
text's length and turned into a probability by a two-parameter logistic fit.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Look-alike letters of other alphabets, then digits and signs written for letters.
LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "е": "e", "н": "h", "і": "i", "ј": "j", "к": "k", "м": "m",
    "о": "o", "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "ε": "e", "ι": "i",
    "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
}
FOLD = str.maketrans(LOOKALIKES)
# Accents that stand as characters of their own, and characters that take up no room.
UNSEEN = re.compile("[\\u0300-\\u036f\\u1ab0-\\u1aff\\u1dc0-\\u1dff\\u20d0-\\u20ff\\ufe20-\\ufe2f"
                    "\\u00ad\\u200b-\\u200f\\u202a-\\u202e\\u2060-\\u2064\\ufe00-\\ufe0f\\ufeff]+")
NOT_LETTERS = re.compile(r"[\W_]+")
# Lengths of the word beginnings that are tried as lexicon entries.
STEM_LENGTHS = range(3, 10)
# Words added to every text's length, so that one match in a very short text is not everything.
SMOOTHING_WORDS = 50


def fold(text: str) -> str:
    """Lower-case words of plain letters with one space around each.

    Full-width, mathematical and accented letters become plain ones, invisible characters vanish.
    """
    if not text.isascii():
        text = UNSEEN.sub("", unicodedata.normalize("NFKD", text))
    return " " + NOT_LETTERS.sub(" ", text.lower().translate(FOLD)).strip() + " "


@dataclass(frozen=True)
class Lexicon:
    """Weighted word beginnings, exception phrases and the logistic fit of the normalised sum."""

    weights: dict[str, float]
    exceptions: frozenset[str]
    slope: float
    intercept: float

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), None))
        found.make_automaton()
        return found


def density(folded: str, automaton: ahocorasick.Automaton) -> float:
    """Log of the matched weight per thousand words. Of the entries that match at one word the
    longest counts; matches that start inside an exception phrase do not."""
    hits: dict[int, tuple[int, float | None]] = {}
    if len(automaton):
        for end, (length, weight) in automaton.iter(folded):
            start = end - length + 1
            hits[start] = max(hits.get(start, (0, None)), (length, weight), key=lambda x: x[0])
    total, clear = 0.0, -1
    for start in sorted(hits):
        length, weight = hits[start]
        if weight is None:
            clear = max(clear, start + length)
        elif start >= clear:
            total += weight
    return math.log1p(1000 * total / (folded.count(" ") + SMOOTHING_WORDS))


def _counted(batches: Iterator[pa.RecordBatch], entries: Callable[[str], set[str]]) -> Iterator[pa.RecordBatch]:
    """Per entry that ``entries`` finds in a folded text: this task's clean and toxic documents with it."""
    counts = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            counts[toxic].update(entries(fold(text)))
    found = list(counts[0].keys() | counts[1].keys())
    yield pa.RecordBatch.from_pydict({
        "entry": pa.array(found, pa.string()),
        "clean": pa.array([counts[0][e] for e in found], pa.int64()),
        "toxic": pa.array([counts[1][e] for e in found], pa.int64())})


def _stems(folded: str) -> set[str]:
    """The beginnings of every word, and short words whole."""
    return {" " + word[:n] for word in set(folded.split()) for n in STEM_LENGTHS if n <= len(word)}


def _phrases(weights: dict[str, float]) -> Callable[[str], set[str]]:
    """Finds each word that starts with an entry: alone, with the word before and the word after."""
    lengths = sorted({len(entry) for entry in weights})

    def find(folded: str) -> set[str]:
        words, found = folded.split(), set()
        for i, word in enumerate(words):
            if any((" " + word)[:n] in weights for n in lengths):
                found.add(f" {word} ")
                found.update(f" {' '.join(pair)} " for pair in (words[max(i - 1, 0):i + 1], words[i:i + 2]))
        return found

    return find


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept by Newton's method with a small ridge; the slope is never negative."""
    a = np.stack([x, np.ones_like(x)], 1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        ridge = np.array([1e-2, 1e-3])
        w = w - np.linalg.solve(a.T @ (a * (p * (1 - p))[:, None]) + np.diag(ridge), a.T @ (p - y) + ridge * w)
    return max(float(w[0]), 0.0), float(w[1])


def learn_lexicon(labelled: DataFrame, min_share: float = 0.01, min_weight: float = 3.0) -> Lexicon:
    """Learn entries, exceptions and the logistic fit from a bounded table of text and label.

    An entry must occur in ``min_share`` of the toxic documents (3 at least) and be
    exp(``min_weight``) times as frequent among them as among clean ones; of nested beginnings the
    shortest is kept. Without labelled rows the lexicon is empty and scores every text 0.5.
    """
    rows = labelled.select("text", F.col("label").alias("toxic"))
    totals = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    least = max(3, math.ceil(min_share * totals.get(1, 0)))

    def frequent(entries: Callable[[str], set[str]], column: str) -> list:
        counts = rows.mapInArrow(lambda batches: _counted(batches, entries), "entry string, clean long, toxic long")
        counts = counts.groupBy("entry").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        return counts.where(F.col(column) >= least).collect()

    def weight(row) -> float:
        return (math.log((row["toxic"] + 0.5) / (totals.get(1, 0) + 1))
                - math.log((row["clean"] + 0.5) / (totals.get(0, 0) + 1)))

    weights: dict[str, float] = {}
    for row in sorted(frequent(_stems, "toxic"), key=lambda r: (len(r["entry"]), r["entry"])):
        entry = row["entry"]
        if weight(row) >= min_weight and not any(entry[:n] in weights for n in range(2, len(entry))):
            weights[entry] = weight(row)
    exceptions = frozenset(r["entry"] for r in frequent(_phrases(weights), "clean") if weight(r) <= 0)
    lexicon = Lexicon(weights, exceptions, 0.0, 0.0)
    fitted = rows.mapInArrow(_densities(lexicon), "x double, toxic int").toPandas()
    if not len(fitted):
        return lexicon
    slope, intercept = _logistic(fitted["x"].to_numpy(float), fitted["toxic"].to_numpy(float))
    return Lexicon(weights, exceptions, slope, intercept)


def _densities(lexicon: Lexicon):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            x = [density(fold(t or ""), automaton) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"x": pa.array(x, pa.float64()), "toxic": batch["toxic"]})
    return run


def score_toxicity(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id and score, the probability (0 to 1) that it is toxic.

    Null and empty texts get the score of a text without any match. Repeated rows get equal
    scores; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            x = np.array([density(fold(t or ""), automaton) for t in batch["text"].to_pylist()], float)
            p = 1 / (1 + np.exp(-np.clip(lexicon.slope * x + lexicon.intercept, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(p)], ["doc_id", "score"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, score double")


def drop_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more; columns and order of columns stay.

    Null and empty texts score as texts without any match. Repeated rows share one verdict.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            x = np.array([density(fold(t or ""), automaton) for t in batch[text_col].to_pylist()], float)
            p = 1 / (1 + np.exp(-np.clip(lexicon.slope * x + lexicon.intercept, -30, 30)))
            yield batch.filter(pa.array(p < threshold))

    return docs.mapInArrow(run, docs.schema)
