"""Corpus preparation from raw documents to token ids, stage by stage.

    from pyspark.sql import SparkSession
    import corpus_pipeline
    corpus_pipeline.run(SparkSession.builder.getOrCreate(), "/data/corpus")

Each stage takes ``(spark, docs, folder)`` and returns the documents that stay.
Its result is written as Parquet and read again by the next one, so a lost
executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.llm import jobs
from fleetscope.session import new_work_dir
from fleetscope.sources.tables import read_table

STAGES = [
    ("language", jobs.keep_known_languages),
    ("quality", jobs.keep_good_quality),
    ("near duplicates", jobs.keep_one_of_each_group),
    ("benchmark decontamination", jobs.drop_contaminated),
    ("tokens", jobs.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a corpus folder; returns the token ids of those that stay."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
