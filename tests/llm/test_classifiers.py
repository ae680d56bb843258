"""Held-out accuracy of the two text classifiers, and their behaviour on odd rows."""

import pytest
from pyspark.sql import functions as F

from tillroll.llm import queries
from tillroll.llm.text_quality import fit_quality, score_quality
from tillroll.llm.toxicity import ToxicityModel, Matcher, drop_toxic, fit_toxicity, fold, score_toxicity


@pytest.mark.parametrize("query,label", [(queries.document_toxicity, "toxic"), (queries.document_quality, "quality")])
def test_held_out_accuracy(spark, data_root, query, label):
    folder = f"{data_root}/sf0.1"
    truth = spark.read.parquet(f"{folder}/labels.parquet").filter(f"{label} IS NOT NULL").select("doc_id", label)
    rows = query(spark, folder).filter("held_out").join(truth, "doc_id").select("predicted", label, "score").collect()
    assert len(rows) > 500 and all(0 <= r["score"] <= 1 for r in rows)
    assert sum(r["predicted"] == r[label] for r in rows) / len(rows) > 0.95


def test_folding():
    assert fold("1DI0T, іdiоt!") == " idiot  idiot  "


def test_exceptions_cover_hits():
    matcher = Matcher(ToxicityModel({"clown ": 3.0, "clo": 1.0}, frozenset(["clown fish", "cloud"])))
    assert matcher.hits(fold("a clown, a clock")) == [(3.0, "clown "), (1.0, "clo")]
    assert matcher.hits(fold("a Clown fish in a cloud")) == []


# Made up for the test: insults are stand-in words.
TOXIC = [(i, f"you are a zonk and a blarg number{i}", 1) for i in range(40)]
CLEAN = [(i, f"we walk along the river and count boats number{i}", 0) for i in range(100, 160)]


def odd_docs(spark):
    rows = [(i, text) for i, text, _ in TOXIC + CLEAN] + [(900, None), (901, ""), (None, "a zonk"), (902, "B1arg zonk " * 50_000)]
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS score", "'y' AS label")


def test_toxicity_of_odd_rows(spark):
    docs = odd_docs(spark)
    labels = spark.createDataFrame([(i, label) for i, _, label in TOXIC + CLEAN] + [(None, 1), (901, None)], "doc_id long, label int")
    model = fit_toxicity(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(docs, model).collect()}
    assert len(scores) == 104 and scores[900] == scores[901] < 0.5 < min(scores[0], scores[902], scores[None])
    kept = drop_toxic(docs, model)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {*range(100, 160), 900, 901}
    repeated = docs.filter("doc_id IN (0, 100)").withColumn("doc_id", F.lit(5))
    assert [r["text"] for r in drop_toxic(repeated, model).collect()] == [text for i, text, _ in CLEAN if i == 100]


def test_quality_of_odd_rows(spark):
    docs = odd_docs(spark)
    labels = spark.createDataFrame([(i, label) for i, _, label in TOXIC + CLEAN], "doc_id long, label int")
    scores = {r["doc_id"]: r["score"] for r in score_quality(docs, fit_quality(docs, labels)).collect()}
    assert len(scores) == 104 and scores[900] == scores[901] and all(0 <= s <= 1 for s in scores.values())


def test_nothing_to_learn_from(spark):
    docs, labels = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, label int")
    for fit, score in ((fit_toxicity, score_toxicity), (fit_quality, score_quality)):
        model = fit(docs, labels)
        assert [r["score"] for r in score(docs, model).collect()] == [0.5]
        assert score(docs.limit(0), model).count() == 0
