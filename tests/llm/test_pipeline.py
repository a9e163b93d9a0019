"""The stages of the corpus pipeline on documents with further columns."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from rowhouse.llm.staging import staged

EXTRA = ["quality_score", "target", "draw", "copies", "source_set", "size", "digest", "component_id"]


def test_stages_keep_further_columns(spark, small_dir, tmp_path):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    docs = docs.withColumns({name: F.concat(F.lit(name), "doc_id") for name in EXTRA})
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(os.path.join(small_dir, "labels.parquet")).write.parquet(str(tmp_path / "labels.parquet"))
    before = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = staged(stage(spark, before, str(tmp_path)), "stage")
        assert after.columns == docs.columns, name
        assert 0 < after.select("doc_id").distinct().count() <= before.count()
        for column in EXTRA:
            assert after.filter(F.col(column) != F.concat(F.lit(column), "doc_id")).isEmpty(), (name, column)
        before = after
