"""The stages of the corpus pipeline, one after the other."""

import os

import corpus_pipeline
from scorecard.llm.tables import stored


def test_each_stage_works_on_what_the_last_one_left(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids = docs.columns, {r.doc_id for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "stage")
        left = [r.doc_id for r in docs.collect()]
        assert docs.columns == columns and len(left) == len(set(left)) and set(left) <= ids, name
        assert len(left) > 0.5 * len(ids)
        ids = set(left)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {r.doc_id for r in packed} == ids and all(len(r.ids) == 4 * r.length <= 4096 for r in packed)
