"""Text quality by how well good and bad example texts help to compress a document.

Two zstandard dictionaries are built, from texts labelled good and bad. A text
that resembles the good examples becomes smaller with their dictionary than with
the other. The difference of the two compressed sizes, divided by the text's own
size, is turned into a score from 0 to 1 by a logistic curve, together with the
compressed share and the length, since both sizes approach each other as a text
grows longer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.calibration import fit_logistic, labelled_sample, probability
from tillroll.llm.tables import ship_library

FEATURES = "label int, features array<double>"
SCORES = "doc_id long, score double"


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    weights: tuple[float, ...]
    level: int


def _dictionary(texts: list[str], size: int) -> bytes:
    """A dictionary of at most `size` bytes; the texts themselves where there are too few to train one."""
    samples = [text.encode() for text in texts if text]
    try:
        return zstandard.train_dictionary(min(size, max(sum(map(len, samples)) // 8, 256)), samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[-size:]


class Compressor:
    """Compressed-size features of a text under the good and the bad dictionary."""

    def __init__(self, model: QualityModel):
        self.compressors = [
            zstandard.ZstdCompressor(
                level=model.level, dict_data=zstandard.ZstdCompressionDict(data), write_content_size=False, write_dict_id=False
            )
            for data in (model.good, model.bad)
        ]
        for compressor in self.compressors:
            compressor.compress(b"")

    def features(self, text: str) -> list[float]:
        data = text.encode()
        good, bad = (len(compressor.compress(data)) for compressor in self.compressors)
        size = len(data) + 1
        return [10 * (bad - good) / size, good / size, math.log(size) / 10]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    per_class: int = 4000,
    dictionary_bytes: int = 65_536,
    example_chars: int = 16_000,
    level: int = 3,
) -> QualityModel:
    """Learn from `docs` (doc_id, text) with `labels` (doc_id, label: 1 good, 0 bad).

    At most `per_class` documents of each label are used, half of them for the
    dictionaries and half for the curve. The dictionaries see stretches of
    `example_chars` characters, at most `per_class` of each label; the curve is
    fitted on whole texts.
    """
    ship_library()
    sample = labelled_sample(docs, labels, per_class)
    stretches = sample.filter("half = 0").select(
        "label",
        F.explode(F.expr(
            f"transform(sequence(0, greatest(length(text) - 1, 0) div {example_chars}),"
            f" i -> substring(text, i * {example_chars} + 1, {example_chars}))"
        )).alias("stretch"),
    )
    examples = [
        [r[0] for r in stretches.filter(F.col("label") == label).select("stretch")
         .orderBy(F.xxhash64("stretch"), "stretch").limit(per_class).collect()]
        for label in (1, 0)
    ]
    model = QualityModel(*(_dictionary(texts, dictionary_bytes) for texts in examples), weights=(), level=level)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = Compressor(model)
        for batch in batches:
            features = [compressor.features(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(features, pa.list_(pa.float64()))], ["label", "features"])

    rows = sample.filter("half = 1").select("label", "text").mapInArrow(measure, FEATURES).collect()
    features = np.array([r["features"] for r in rows]).reshape(-1, 3)
    weights = fit_logistic(features, np.array([r["label"] for r in rows]))
    return QualityModel(model.good, model.bad, tuple(weights.tolist()), level)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of each row of `docs` (doc_id, text), whole texts.

    One narrow pass. Null texts score as empty ones; null and repeated ids pass
    through; an empty table gives no rows; other columns are ignored.
    """
    ship_library()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = Compressor(model)
        for batch in batches:
            features = [compressor.features(text.as_py() or "") for text in batch.column(1)]
            scores = probability(np.array(features).reshape(-1, 3), np.array(model.weights))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, SCORES)
