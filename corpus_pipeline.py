"""From raw documents to a training mix: each stage reads what the one before it wrote.

Every stage is a function of ``(spark, docs, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.decontamination import drop_leaked
from fleetscope.llm.language_id import settle_languages
from fleetscope.llm.mixing import mix_sources
from fleetscope.llm.near_duplicates import drop_near_duplicates
from fleetscope.llm.personal_data import mask_personal_data
from fleetscope.llm.storage import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a known language; a missing or wrong ``lang`` is replaced by the one that the text shows."""
    return settle_languages(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates (five-word shingles, 80 % in common)."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaked(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; ``n_chars`` follows the new text."""
    return mask_personal_data(docs).withColumn("n_chars", F.char_length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix: documents as often as they are taken to bring the sources to their weights."""
    return mix_sources(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", hide_personal_data),
    ("mix", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
