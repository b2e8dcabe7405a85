"""Corpus jobs by table folder: each takes a session and the folder of ``<table>.parquet`` and covers whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tremor.llm import alignment, byte_pairs, decontamination, language, near_duplicates, personal_data, repeats, sections, shards, toxicity, urls

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token ranks from a file, by default the multilingual one in the folder ``TOKENIZER_DIR`` names."""
    return byte_pairs.read_ranks(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def token_round_trip(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and give digests of both."""
    return byte_pairs.round_trip(table(spark, tables_dir, "documents"), read_ranks(ranks_path))


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in benchmark texts, and in which."""
    return decontamination.contamination_report(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def tokens_by_line(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Tokens of every line of every document."""
    return sections.tokens_by_line(table(spark, tables_dir, "documents"), read_ranks(ranks_path))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    return shards.shard_documents(table(spark, tables_dir, "documents"))


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block the URL of every page."""
    return urls.filter_urls(table(spark, tables_dir, "pages"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stand in passages that the corpus repeats."""
    return repeats.repeats_report(table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, with the labelled examples that speak for it."""
    return toxicity.score_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document."""
    return language.held_out_predictions(table(spark, tables_dir, "documents"))


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizers_dir: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document."""
    folder = tokenizers_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as byte_level, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as pieces:
        return alignment.align_documents(table(spark, tables_dir, "documents"), byte_level.read(), pieces.read())


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail addresses, card numbers and other personal data in every document."""
    return personal_data.personal_data_report(table(spark, tables_dir, "documents"))
