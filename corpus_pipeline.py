"""Turn raw documents into training tokens: filter, deduplicate, decontaminate and tokenize."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewarden.llm import stages
from tablewarden.llm.corpus import freeing_shuffle_files
from tablewarden.runtime.scratch import create_scratch_folder, scratch_scope
from tablewarden.sources.folder import InputFolder

STAGES = [
    ("toxicity", stages.without_toxic),
    ("simhash_near_dedup", stages.without_near_duplicates),
    ("suffix_array_dedup", stages.without_repeated_passages),
    ("benchmark_decontamination", stages.without_benchmark_leaks),
    ("byte_level_bpe", stages.tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, token ``ids`` and ``n_tokens`` for documents that pass every stage.

    Each stage's output is checkpointed to the shared folder as Parquet, so losing an executor
    recomputes at most one stage. A stage's intermediate tables are deleted when it finishes.
    """
    docs_df = InputFolder(spark, sf_dir)["documents"]
    checkpoint_dir = create_scratch_folder(spark)
    for name, stage in STAGES:
        with scratch_scope(), freeing_shuffle_files(spark):
            stage(spark, docs_df, sf_dir).write.parquet(f"{checkpoint_dir}/{name}")
        docs_df = spark.read.parquet(f"{checkpoint_dir}/{name}")
    return docs_df
