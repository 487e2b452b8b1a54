"""Corpus jobs of ``(spark, data_dir)``: each applies one operator to a whole table."""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (decontamination, html_text, licenses, mixing, quality_rules, simhash, token_shards, top_k,
                          toxicity)
from starmart.llm.tables import shared_folder, table


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words lie in passages of benchmark items, and of which."""
    rows = decontamination.find_passages(table(spark, data_dir, "documents"),
                                         table(spark, data_dir, "benchmark"))
    found, items = F.col("found"), decontamination.item_list(F.col("found"))
    return rows.select(
        "row.doc_id", "found.n_words", "found.n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (found["n_hit"] > 0).alias("contaminated"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its SimHash fingerprint and the smallest document id of its near copies."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"), shingle=3, max_bits=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))


def three_one_two(sizes: DataFrame) -> DataFrame:
    """Word targets of the mix: 150% of all words, sources weighing 3, 1, 2 in turn, twice at most."""
    return mixing.weighted_targets(sizes, weights=[3, 1, 2], share=1.5, cap=2.0)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words a mix of the sources takes from it, repeats counted."""
    chosen = mixing.mix(table(spark, data_dir, "documents"), three_one_two, cap=2)
    return chosen.select("doc_id", "size", "source_size", "target",
                         (F.col("copies") * F.col("size")).alias("taken"))


def tokenizer_json(folder: str | None = None) -> str:
    """The byte-level tokenizer file, from ``folder`` or the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


CHECKSUM = {"ids_crc32": ("bigint", pa.int64(), lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))}


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token shards and read back where each lies, with a checksum."""
    path = shared_folder(spark, "token-shards")
    token_shards.write_shards(table(spark, data_dir, "documents"), tokenizer_json(), path)
    return token_shards.read_shards(spark, path, CHECKSUM)


def _held_out() -> Column:
    """A fifth of the documents, by a checksum of their id, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> toxicity.Model:
    return toxicity.fit(docs, table(spark, data_dir, "labels").where(~_held_out()))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document a toxicity score from 0 to 1, learned from labels outside the held-out fifth."""
    docs = table(spark, data_dir, "documents")
    model = toxicity_model(spark, docs, data_dir)
    scored = docs.select("doc_id", _held_out().alias("held_out"),
                         toxicity.toxicity(docs, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector id with all other vectors."""
    return top_k.top_k(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per web page its article's text, without the site's template and other surroundings."""
    found = html_text.main_text(table(spark, data_dir, "pages"))
    return found.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license text or notice in the documents, with how much of its template matched."""
    return licenses.find_licenses(table(spark, data_dir, "documents"), licenses.templates())


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its text statistics, and whether base rules and learned ones keep it.

    The rules are learned from the labels outside the held-out fifth.
    """
    docs = table(spark, data_dir, "documents")
    rules = quality_rules.train(docs, table(spark, data_dir, "labels").where(~_held_out()))
    return quality_rules.judge(docs, rules).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rejected_by")
