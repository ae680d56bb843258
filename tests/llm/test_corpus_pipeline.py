from collections import defaultdict

import corpus_pipeline


def test_raw_documents_to_packed_sequences(spark, prose, tmp_path):
    question = " ".join(f"question{i}" for i in range(30))
    # Made-up documents: labelled ones, half of them with an insult, then odd ones.
    docs = [(i, prose(60) + (" stupid idiot" * 5 if i % 2 else ""), "web") for i in range(80)]
    labels = [(i, 1, i % 2) for i in range(80)]
    long_text = prose(9000)
    docs += [(100, None, "web"), (101, "", None), (102, long_text, "web"), (103, long_text + " more", "web"),
             (104, question, "web"), (105, prose(50), "web")]
    docs.append(docs[-1])
    for name, rows, schema in (
        ("documents", docs, "doc_id long, text string, source string"),
        ("labels", labels, "doc_id long, quality int, toxic int"),
        ("benchmark", [(1, question), (2, None)], "item_id long, text string"),
    ):
        spark.createDataFrame(rows, schema).selectExpr("*", "1 AS extra").write.parquet(f"{tmp_path}/{name}.parquet")

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # Toxic ones, the later of two near copies, the repeated row and the benchmark question are gone.
    assert {r["doc_id"] for r in packed} == {*range(0, 80, 2), 100, 101, 102, 105}
    pieces, sequences = defaultdict(int), defaultdict(int)
    for r in packed:
        pieces[r["doc_id"]] += r["length"]
        sequences[r["sequence_id"]] += r["length"]
    assert all(pieces[r["doc_id"]] == r["doc_tokens"] for r in packed) and max(sequences.values()) <= 4096


def test_no_documents(spark, tmp_path):
    for name, schema in (("documents", "doc_id long, text string, source string"), ("labels", "doc_id long, quality int, toxic int"),
                         ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
