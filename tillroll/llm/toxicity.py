"""Toxicity by a weighted lexicon that is learned from labelled texts.

Texts are folded first: lower case, look-alike letters of other alphabets and
digits standing for letters become Latin letters, punctuation becomes spaces.
The lexicon holds whole words and word beginnings that occur mostly in toxic
texts, weighted by their log-odds. One Aho-Corasick automaton finds all of them
in one pass. A hit does not count where an exception phrase covers it: a word
that begins like a lexicon entry but belongs to harmless texts, or a phrase given
by the caller. The sum of weights, plain and per length of text, becomes a score
from 0 to 1 by a logistic curve.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.calibration import fit_logistic, labelled_sample, probability
from tillroll.llm.tables import ship_library

# Cyrillic, Greek and other letters that look like the Latin letter beside them.
LOOK_ALIKES = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "н": "h",
    "о": "o", "р": "p", "ԛ": "q", "ѕ": "s", "т": "t", "у": "y", "ѵ": "v", "ԝ": "w", "х": "x", "ё": "e",
    "α": "a", "β": "b", "ε": "e", "η": "n", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u",
    "χ": "x", "ı": "i", "ɡ": "g", "ⅼ": "l",
}
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g"}
_SPACES = "\t\n\r\x0b\x0c\xa0" + string.punctuation.replace("'", "")
FOLD = {**LOOK_ALIKES, **DIGITS, **dict.fromkeys(_SPACES, " ")}
_FOLD_TABLE = str.maketrans(FOLD)

MIN_STEM, MAX_STEM = 4, 12
FEATURES = "label int, features array<double>"
SCORES = "doc_id long, score double, terms array<string>"


def fold(text: str) -> str:
    return f" {text.lower().translate(_FOLD_TABLE)} "


@dataclass(frozen=True)
class ToxicityModel:
    """Folded terms with their weights; a term begins at a word's start and may end with a space."""

    lexicon: dict[str, float]
    exceptions: frozenset[str]
    weights: tuple[float, ...] = ()


class Matcher:
    """The automaton of a model's terms and exception phrases."""

    def __init__(self, model: ToxicityModel):
        self.automaton = ahocorasick.Automaton()
        for term, weight in model.lexicon.items():
            self.automaton.add_word(" " + term, (len(term) + 1, weight, term))
        for phrase in model.exceptions:
            self.automaton.add_word(f" {phrase} ", (len(phrase) + 2, None, phrase))
        if len(self.automaton):
            self.automaton.make_automaton()

    def hits(self, folded: str) -> list[tuple[float, str]]:
        """Weight and term at each word where terms begin, the heaviest one of each word."""
        if not len(self.automaton):
            return []
        best: dict[int, tuple[float, str]] = {}
        excused: list[tuple[int, int]] = []
        for last, (size, weight, term) in self.automaton.iter(folded):
            start = last - size + 1
            if weight is None:
                excused.append((start, last))
            elif start not in best or best[start][0] < weight:
                best[start] = (weight, term)
        for start, last in excused:
            for at in [at for at in best if start <= at < last] if len(best) < last - start else range(start, last):
                best.pop(at, None)
        return list(best.values())

    def features(self, text: str) -> tuple[list[float], list[str]]:
        folded = fold(text)
        hits = self.hits(folded)
        total = sum(weight for weight, _ in hits)
        words = folded.count(" ") or 1
        return [math.log1p(total), math.log1p(100 * total / words)], sorted({term.strip() for _, term in hits})


def _term_counts(sample: DataFrame, min_toxic: int) -> list[tuple[str, int, int]]:
    """Terms with the number of toxic and of clean texts they occur in, for terms of `min_toxic` toxic texts or more."""
    folded = F.translate(F.lower("text"), "".join(FOLD), "".join(FOLD.values()))
    words = (
        sample.select("label", F.explode(F.array_distinct(F.split(folded, " +"))).alias("word"))
        .filter(F.length("word").between(2, 40))
        .groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    )
    stems = F.transform(
        F.sequence(F.lit(MIN_STEM), F.least(F.length("word"), F.lit(MAX_STEM))), lambda n: F.substring("word", F.lit(1), n)
    )
    terms = F.when(F.length("word") >= MIN_STEM, F.concat(stems, F.array(F.concat("word", F.lit(" "))))).otherwise(
        F.array(F.concat("word", F.lit(" ")))
    )
    counts = (
        words.select(F.explode(terms).alias("term"), "toxic", "clean")
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    kept = (F.col("toxic") >= min_toxic) | (F.col("term").endswith(" ") & (F.col("clean") >= min_toxic))
    return [tuple(r) for r in counts.filter(kept).collect()]


def choose_terms(
    counts: list[tuple[str, int, int]], n_toxic: int, n_clean: int, min_toxic: int, min_weight: float
) -> ToxicityModel:
    """Pick the lexicon and its exceptions from term counts."""
    counted = {term: (toxic, clean) for term, toxic, clean in counts}

    def weight(term: str) -> float:
        toxic, clean = counted[term]
        return math.log((toxic + 0.5) / (n_toxic + 1)) - math.log((clean + 0.5) / (n_clean + 1))

    # A beginning that one longer term accounts for says less than that term.
    covered = {term[:-1] for term in counted if counted[term][0] >= 0.95 * counted.get(term[:-1], (math.inf,))[0]}
    lexicon: dict[str, float] = {}
    for term in sorted(counted, key=lambda t: (len(t), t)):
        if counted[term][0] < min_toxic or term in covered or (own := weight(term)) < min_weight:
            continue
        if all(lexicon.get(term[:n], -math.inf) < own - 0.5 for n in range(1, len(term))):
            lexicon[term] = own
    exceptions = frozenset(
        term[:-1]
        for term in counted
        if term.endswith(" ") and weight(term) < 0 and any(term[:n] in lexicon for n in range(1, len(term)))
    )
    return ToxicityModel(lexicon, exceptions)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = (),
    per_class: int = 4000,
    min_toxic: int = 6,
    min_weight: float = 2.5,
) -> ToxicityModel:
    """Learn from `docs` (doc_id, text) with `labels` (doc_id, label: 1 toxic, 0 clean).

    At most `per_class` documents of each label are used, half of them for the
    lexicon and half for the curve. A term needs `min_toxic` toxic texts and a
    log-odds weight of `min_weight`. `exceptions` are harmless phrases in which
    lexicon terms do not count.
    """
    ship_library()
    sample = labelled_sample(docs, labels, per_class)
    learning = sample.filter("half = 0")
    sizes = {r["label"]: r["count"] for r in learning.groupBy("label").count().collect()}
    chosen = choose_terms(_term_counts(learning, min_toxic), sizes.get(1, 0), sizes.get(0, 0), min_toxic, min_weight)
    given = frozenset(" ".join(fold(phrase).split()) for phrase in exceptions)
    model = ToxicityModel(chosen.lexicon, chosen.exceptions | given)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(model)
        for batch in batches:
            features = [matcher.features(text.as_py())[0] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(features, pa.list_(pa.float64()))], ["label", "features"])

    rows = sample.filter("half = 1").select("label", "text").mapInArrow(measure, FEATURES).collect()
    features = np.array([r["features"] for r in rows]).reshape(-1, 2)
    weights = fit_logistic(features, np.array([r["label"] for r in rows]))
    return ToxicityModel(model.lexicon, model.exceptions, tuple(weights.tolist()))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1, higher is more toxic) and the terms found, for each row of `docs` (doc_id, text).

    One narrow pass over whole texts. Null texts score as empty ones; null and
    repeated ids pass through; an empty table gives no rows; other columns are
    ignored.
    """
    ship_library()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(model)
        for batch in batches:
            found = [matcher.features(text.as_py() or "") for text in batch.column(1)]
            scores = probability(np.array([f for f, _ in found]).reshape(-1, 2), np.array(model.weights))
            terms = pa.array([t for _, t in found], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), terms], ["doc_id", "score", "terms"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, SCORES)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """Rows of `docs` whose own text scores below `threshold`, columns unchanged. Ids play no part."""
    ship_library()

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(model)
        for texts in batches:
            features = [matcher.features(text.as_py() or "")[0] for text in texts]
            yield pa.array(probability(np.array(features).reshape(-1, 2), np.array(model.weights)))

    return docs.filter(score("text") < threshold)
