"""The corpus pipeline from end to end, on whole small tables and on one without rows."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_documents_come_out_whole_and_once_a_text(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    docs = spark.read.parquet(f"{folder}/documents.parquet").drop("quality")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    given, left = {(r.doc_id, r.text) for r in docs.collect()}, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        left[name] = docs.collect()
        assert {(r.doc_id, r.text) for r in left[name]} <= given, name
        given = {(r.doc_id, r.text) for r in left[name]}
    good = [r for r in left["quality"] if labels.get(r.doc_id) == 1]
    assert len(good) >= 0.9 * sum(q == 1 for i, q in labels.items())
    texts = [r.text.lower() for r in left["exact_copies"] if r.text]
    assert len(texts) == len(set(texts)) and len(left["near_copies"]) <= len(left["exact_copies"])
    # The mix repeats documents, each at most three times, and drops those without words.
    assert all(r.text.split() and r.lossless for r in left["encode_pieces"])
    assert len(left["encode_pieces"]) == len(left["mix_sources"]) <= 3 * len(left["near_copies"])


def test_no_documents(spark, sf001, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{sf001}/{name}.parquet").where("false").write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
