"""Token counts of documents in flat token files, found by their separators.

A flat file is nothing but token ids of fixed width; a separator id ends each document. Files are read in
blocks that know nothing of documents. Each block is searched at once for separators; then a prefix scan
over one small row per block tells how many tokens and documents came before and where the last document
started, which stitches documents that cross blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from starmart.llm.tables import stored


#: Bytes of token files that one task reads.
TASK_BYTES = 64 << 20


def opened(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a Spark path, and the path in it."""
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(uri, safe="/:@"))


def read_blocks(spark: SparkSession, path: str | list[str], width: int = 2, block_tokens: int = 1 << 20) -> DataFrame:
    """Blocks (file, block, ids) of the flat token files under ``path``, of any size.

    Files are listed by name and length only; tasks then seek to their own blocks, so one large file is
    read by many. In a store that Arrow cannot open, Spark reads whole files, each below 2 GiB.
    """
    files = spark.read.format("binaryFile").load(path)
    size = width * block_tokens
    block = F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("length") / size) - 1, F.lit(0)))).alias("block")
    listed = files.agg(F.min("path").alias("path"), F.sum("length").alias("bytes")).first()
    try:
        system, name = opened(listed["path"] or "/")
        system.get_file_info(name)
    except (OSError, ValueError):
        return files.select(F.col("path").alias("file"), block, "content").select(
            "file", "block", F.substring("content", (F.col("block") * size + 1).cast("int"), F.lit(size)).alias("ids"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, name = opened(row["file"])
                with system.open_input_file(name) as file:
                    ids = file.read_at(min(size, row["length"] - row["block"] * size), row["block"] * size)
                yield pa.RecordBatch.from_pydict({"file": [row["file"]], "block": [row["block"]], "ids": [ids]})

    tasks = max(spark.sparkContext.defaultParallelism, math.ceil((listed["bytes"] or 0) / TASK_BYTES))
    ranges = files.select(F.col("path").alias("file"), "length", block).repartition(tasks)
    return ranges.mapInArrow(read, "file string, block long, ids binary")


def document_tokens(blocks: DataFrame, separator: int, width: int = 2) -> DataFrame:
    """Per document of the files: file, document (from 0), start, n_tokens and ``ended``.

    ``blocks`` has columns file, block (its place in the file) and ids (little-endian unsigned integers of
    ``width`` bytes). n_tokens leaves the separator out, so two neighbouring separators hold an empty
    document. Tokens after a file's last separator are a document that has not ended. NULL and empty
    blocks hold nothing; blocks must be unique within their file.
    """
    def find(values: pa.Array) -> pa.Array:
        return pa.array([np.flatnonzero(np.frombuffer(value.as_py() or b"", f"<u{width}") == separator)
                         for value in values], pa.list_(pa.int64()))

    find.__annotations__ = {"values": pa.Array, "return": pa.Array}
    ends = F.arrow_udf(find, ArrayType(LongType()))
    found = stored(blocks.select("file", "block", (F.coalesce(F.octet_length("ids"), F.lit(0)) / width).cast("long").alias("size"),
                                 ends("ids").alias("ends")))
    in_file = Window.partitionBy("file").orderBy("block")
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    sums = found.select("file", "block", "size", F.size("ends").alias("count"), F.try_element_at("ends", F.lit(-1)).alias("last"))
    sums = sums.withColumn("offset", F.coalesce(F.sum("size").over(before), F.lit(0)))
    sums = sums.select("file", "block", "offset", (F.col("offset") + F.col("size")).alias("stop"),
                       F.coalesce(F.sum("count").over(before), F.lit(0)).alias("documents"), "count",
                       (F.coalesce(F.max(F.col("offset") + F.col("last")).over(before), F.lit(-1)) + 1).alias("open"),
                       (F.coalesce(F.max(F.col("offset") + F.col("last")).over(in_file), F.lit(-1)) + 1).alias("open_after"),
                       F.lead("block").over(in_file).isNull().alias("final"))
    placed = found.join(sums.select("file", "block", "offset", "documents", "open"), ["file", "block"])
    ended = placed.select("file", "offset", "documents", "open", "ends", F.posexplode("ends").alias("at", "end")).select(
        "file", (F.col("documents") + F.col("at")).alias("document"),
        F.when(F.col("at") == 0, F.col("open")).otherwise(
            F.col("offset") + F.try_element_at("ends", F.greatest("at", F.lit(1))) + 1).alias("start"),
        (F.col("offset") + F.col("end")).alias("end"))
    ended = ended.select("file", "document", "start", (F.col("end") - F.col("start")).alias("n_tokens"), F.lit(True).alias("ended"))
    rest = sums.where("final and stop > open_after").select(
        "file", (F.col("documents") + F.col("count")).alias("document"), F.col("open_after").alias("start"),
        (F.col("stop") - F.col("open_after")).alias("n_tokens"), F.lit(False).alias("ended"))
    return ended.unionByName(rest)
