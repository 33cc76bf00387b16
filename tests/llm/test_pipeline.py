"""The corpus pipeline from end to end on odd rows, and on an empty table."""

import corpus_pipeline
from tests.llm.conftest import PROSE, odd_rows


def test_stages_pass_odd_documents_on(spark, odd, documents, scratch):
    labels = [(1, 1), (9, 1), (6, 0), (None, None), (2, None)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    for docs in (odd.withColumn("n_chars", odd["doc_id"]), documents([]).selectExpr("*", "doc_id as n_chars")):
        columns = docs.columns
        for name, apply in corpus_pipeline.STAGES:
            docs = corpus_pipeline.stage(apply(spark, docs, scratch), "test-stage")
            assert docs.columns == columns or name == corpus_pipeline.STAGES[-1][0]
        assert {r.text for r in docs.collect()} <= {PROSE, *(row[1] for row in odd_rows())}


def test_run_reads_the_documents(spark, documents, scratch):
    rows = [(i, f"{PROSE} {i} " + " ".join(f"only{i}x{k}" for k in range(30)), "en", "ab"[i % 2]) for i in range(20)]
    documents(rows).selectExpr("*", "length(text) as n_chars").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    result = corpus_pipeline.run(spark, scratch)
    texts = {row[0]: row[1] for row in rows}
    assert result.count() > 10 and all(r.text == texts[r.doc_id] and 4 * r.n_tokens == len(r.ids) for r in result.collect())
