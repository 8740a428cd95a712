import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents_once(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.schema.names == docs.schema.names and kept.count() <= docs.count()
        assert stage(spark, docs.limit(0), folder).count() == 0
    packed = corpus_pipeline.run(spark, folder)
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    clean = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    assert 0 < len(ids) < clean.count()


def test_stages_leave_columns_of_any_name(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    named = docs.withColumns({c: F.concat(F.lit(c), "doc_id") for c in ("kept", "group_size", "N_words", "fingerprint")})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, named, folder)
        assert kept.columns == named.columns and kept.count() > 0.5 * docs.count()
        assert kept.where("kept <> concat('kept', doc_id) or N_words <> concat('N_words', doc_id)").count() == 0
