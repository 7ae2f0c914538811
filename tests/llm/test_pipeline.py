import os

import corpus_pipeline


def test_every_stage_takes_odd_and_empty_tables(spark, odd_documents, odd):
    for docs in (odd_documents, odd_documents.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, odd)
            assert name == "tokens" or out.columns == docs.columns
            assert out.count() <= 2 * docs.count()


def test_repeated_rows_of_a_document_count_once(spark, odd_documents, odd):
    docs = odd_documents.unionAll(odd_documents.where("doc_id = 5 or doc_id = 2"))
    ids = [r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, docs, odd).collect()]
    # 5, 6 and 7 share all their words.
    assert ids.count(5) == ids.count(2) == ids.count(None) == 1 and 6 not in ids and 7 not in ids
    assert {1, 2, 3, 4, 8, 9} <= set(ids)


def test_pipeline_takes_decisions(spark, tiny):
    rows = corpus_pipeline.run(spark, tiny).collect()
    before = spark.read.parquet(os.path.join(tiny, "documents.parquet")).count()
    assert 0 < len({r["doc_id"] for r in rows}) < before
    assert all(len(r["ids"]) == 4 * r["n_tokens"] for r in rows)
