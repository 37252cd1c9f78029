"""The corpus pipeline: raw documents to clean, tokenised training data in five stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.llm import jobs
from quayside.session import materialize
from quayside.sources.tables import table

#: Name and function of each stage, in order. A function takes (spark, docs, folder), where docs are
#: the documents that the stage before kept and folder holds the other tables.
STAGES = [
    ("toxicity", jobs.without_toxic),
    ("near_duplicates", jobs.without_near_duplicates),
    ("benchmark_passages", jobs.without_benchmark_passages),
    ("secrets", jobs.without_live_secrets),
    ("tokens", jobs.as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents. Each result is stored before the next begins."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
