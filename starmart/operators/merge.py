"""Keyed upserts of delivered records into a table, and the dedup they rely on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(records: DataFrame, key: str, order_by, columns) -> DataFrame:
    """For each non-NULL key, the record with the greatest ``order_by`` values.

    Implemented as ``max(struct(order..., payload...))`` per key: an aggregate with a map-side
    partial step (sort-based, as the payload holds strings), so a key that is delivered very
    often is reduced inside each input partition and never gathered whole into one task (a
    row_number window would sort all of its rows in one place). Ties on every ordering column
    resolve by the payload columns, deterministically.
    """
    payload = [c for c in columns if c != key]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)],
                      *[F.col(c) for c in payload])
    best = (records.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.max(packed).alias("_best")))
    return best.select(F.col(key), *[F.col("_best")[c].alias(c) for c in payload])


def upsert(target: DataFrame, source: DataFrame, key: str, columns) -> DataFrame:
    """Merge ``source`` (at most one row per key) into ``target`` by ``key``.

    * every target row whose key equals a source key is replaced by that source row; all copies
      of a repeated key are replaced by the same values;
    * target rows without a match stay unchanged, repeats and NULL keys included;
    * each source key absent from the target is inserted once.

    Target rows with a NULL key cannot match and bypass the join altogether, so a large block
    of NULL keys adds no shuffle skew. The join is a left outer join (AQE may split a skewed
    key, and broadcasts a small delivery); inserts are an anti join against the target keys
    that matched the delivery.
    """
    columns = list(columns)
    keyed = target.where(F.col(key).isNotNull())
    unkeyed = target.where(F.col(key).isNull()).select(*columns)
    src = source.select(*columns)
    incoming = src.select(F.col(key), F.lit(True).alias("_matched"),
                          *[F.col(c).alias(f"_new_{c}") for c in columns if c != key])
    joined = keyed.join(incoming, on=key, how="left")
    updated = joined.select(*[
        F.col(c) if c == key else
        F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
        for c in columns])
    # Keys that already exist: target keys semi-joined to the delivered keys, then made distinct.
    # A delivery much smaller than the table is broadcast, so this filters the table map-side
    # and only matched keys are shuffled; a hot key is combined before that shuffle.
    matched = keyed.select(key).join(src.select(key), on=key, how="left_semi").distinct()
    inserted = src.join(matched, on=key, how="left_anti").select(*columns)
    return updated.unionByName(unkeyed).unionByName(inserted)
