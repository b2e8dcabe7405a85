"""From raw documents to token ids: the stages that turn a crawl into training text.

Each stage takes what the one before it kept. ``run`` writes every stage's result as Parquet in the
session's shared folder and reads it again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremor.llm import byte_pairs, decontamination, jobs, language, near_duplicates, repeats
from tremor.session import run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter or text: no language can be told. The language model itself rejects none."""
    return language.keep_identified(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that stand elsewhere too."""
    return repeats.remove_repeats(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark texts."""
    return decontamination.remove_contaminated(docs, jobs.table(spark, tables_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace every text by its token ids, checked by decoding them again."""
    return byte_pairs.encode_checked(docs, jobs.read_ranks())


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate join", keep_one_of_near_duplicates),
    ("substring deduplication", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_texts),
    ("byte-pair encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs, folder = jobs.table(spark, tables_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
