"""From raw documents to token shards: filter, deduplicate, decontaminate, mix and encode a corpus.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. ``run`` writes every stage's
result as Parquet to the storage all executors share and reads it again as the next stage's input,
so a lost executor never repeats an earlier stage. All stages but the last return the columns of
``documents``. ``data_dir`` also holds the ``labels`` and ``benchmark`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import decontamination, mixing, queries, simhash, token_shards, toxicity
from starmart.llm.tables import shared_folder, table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return toxicity.without_toxic(docs, queries.toxicity_model(spark, docs, data_dir))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.one_of_each(docs, shingle=3, max_bits=3)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return decontamination.remove_passages(docs, table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source gets its share of the words."""
    return mixing.mixed(docs, queries.three_one_two, cap=2)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the mix as token shards; returns where each document lies in them."""
    path = shared_folder(spark, "token-shards")
    token_shards.write_shards(docs, queries.tokenizer_json(), path)
    return token_shards.read_shards(spark, path, queries.CHECKSUM)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_sources),
    ("token_output", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``; returns the last stage's result."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = shared_folder(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
