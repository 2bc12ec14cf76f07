"""From raw documents to a training mix, stage by stage.

Each stage takes the documents that the stage before it kept. ``run`` writes each
result as Parquet and reads it again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamloom import session
from streamloom.llm.decontamination import without_benchmark
from streamloom.llm.language import in_known_language
from streamloom.llm.mixing import training_mix
from streamloom.llm.near_duplicates import one_of_each_group
from streamloom.llm.secrets import without_secrets
from streamloom.plans.common import table


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Name the language of texts without a label; drop those without letters."""
    return in_known_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a question of the benchmark."""
    return without_benchmark(docs, table(spark, data_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask passwords, keys and the like within the texts."""
    return without_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Choose documents, some of them twice, so that each source reaches its share of words."""
    return training_mix(docs)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder; results stay in the shared working folder."""
    docs, folder = table(spark, data_dir, "documents"), session.run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
