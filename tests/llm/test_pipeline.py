from __future__ import annotations

from corpus import SCHEMA, documents
from corpus_pipeline import STAGES, run


def test_each_stage_works_on_what_the_last_one_kept(spark, tmp_path):
    docs = spark.createDataFrame(documents(), SCHEMA)
    kept = [{r.doc_id: r.text for r in docs.collect()}]
    for i, (_, apply) in enumerate(STAGES[:-1]):
        result = apply(spark, docs, "")
        assert result.columns == docs.columns
        result.write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        kept.append({r.doc_id: r.text for r in docs.collect()})
        assert kept[-1].items() <= kept[-2].items()
    good, unique, distinct, mixed = kept[1:]
    assert all(len(text.split()) >= 20 for text in good.values())
    assert sorted(unique.values()) == sorted(set(good.values()))
    assert len(distinct) < len(unique) < len(good)
    packed = STAGES[-1][1](spark, docs, "")
    assert {r.doc_id for r in packed.collect()} == set(mixed)


def test_empty_and_stored_documents(spark, odd, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert run(spark, str(tmp_path)).count() == 0
    assert run(spark, odd).count() > 0
