"""From raw documents to a training mixture, in five stages.

Each stage takes the documents its predecessor kept, with the columns of ``documents``, and works on all of them. Results
are written as Parquet under ``spark.checkpoint.dir`` and read again, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from photoledger.llm import decontamination, exact_dedup, mixing, near_dedup, toxicity
from photoledger.llm.text import prepare_workers
from photoledger.session import new_run_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score as toxic go."""
    prepare_workers(spark)
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each distinct text stays."""
    return exact_dedup.drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies stays."""
    prepare_workers(spark)
    return near_dedup.drop_near_copies(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages of benchmark items are cut out of the documents that they contaminate; one that is nothing else goes."""
    prepare_workers(spark)
    return decontamination.cut_benchmark_text(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), length="n_chars")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents are repeated so that small sources get a larger share, and shuffled."""
    return mixing.mix_sources(docs, mixing.repetition_rates(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact duplicates", remove_exact_copies),
    ("near duplicates", remove_near_copies),
    ("benchmark decontamination", remove_benchmark_text),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``."""
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
