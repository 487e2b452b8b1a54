"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the number of times the mix should read it. Among all rates that give
each source its target number of words, the chosen ones stay as close as possible to the documents'
prior rates (in relative entropy over words). They have the form ``min(cap, prior * exp(tilt))`` with one
tilt per source, which Newton's method finds from the dual's value and slope. A source's words are
summed per prior rate first, so each source is solved from a short array in one row, all
sources at once, with SQL functions only.

Rates are then rounded into whole copies. Along a source's documents, largest first, the sum of
rates is rounded rather than each rate, so a source misses its target by less than its largest
document; small documents then make up for what is left. Running sums are taken within bounded buckets
and over bucket totals, so that a source with a third of all rows is no single task's work.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Prior rates are rounded to this many steps per doubling, which bounds a source's array.
PRIOR_STEPS = 16
NEWTON_STEPS = 60
#: Buckets per source and size class for running sums.
BUCKETS = 64
CLASSES_PER_DOUBLING = 8


def word_count(text: Column) -> Column:
    """White-space separated words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def weighted_targets(sizes: DataFrame, weights: list[float], share: float, cap: float) -> DataFrame:
    """Targets per source: ``share`` of all words, dealt by ``weights`` in turn over sorted sources.

    ``sizes`` has ``source`` and ``source_size``, one row each. A source stops at ``cap`` times its size and
    the excess goes to the others by weight. With sources sorted by size over weight, those that
    stop come first; the others share what these leave. One row per source passes one window.
    """
    ordered = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    turn = F.pmod(F.row_number().over(ordered) - 1, F.lit(len(weights))) + 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn))
    everything = Window.partitionBy()
    by_ratio = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(),
                              F.col("source").cast("binary"))
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    left = share * F.sum("source_size").over(everything) - cap * F.coalesce(
        F.sum("source_size").over(before), F.lit(0))
    weight_left = F.sum("weight").over(by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = weighted.withColumn("level", left / weight_left)
    full = F.col("level") * F.col("weight") >= cap * F.col("source_size")
    # The first source that does not stop sets the level for itself and all after it.
    level = level.withColumn("open_level", F.min(F.when(~full, F.struct(
        F.col("source_size") / F.col("weight"), F.col("source").isNull(), F.col("source"), F.col("level").alias("level")))
    ).over(everything)["level"])
    target = F.least(F.coalesce(F.col("open_level") * F.col("weight"), cap * F.col("source_size")),
                     cap * F.col("source_size"))
    return level.select("source", "source_size", target.cast("double").alias("target"))


def _tilt(cells: Column, target: Column, cap: float) -> Column:
    """Solve ``sum(words * min(cap, prior * exp(tilt))) = target`` for one source.

    Newton's steps are kept within a shrinking bracket; a step that leaves it is replaced by the
    bracket's middle.
    """
    def rate(cell, tilt):
        return F.least(F.lit(cap), cell["prior"] * F.exp(tilt))

    def measured(state):
        total = F.aggregate(cells, F.lit(0.0), lambda s, c: s + c["words"] * rate(c, state["tilt"]))
        slope = F.aggregate(cells, F.lit(0.0), lambda s, c: s + F.when(
            c["prior"] * F.exp(state["tilt"]) < cap, c["words"] * rate(c, state["tilt"])).otherwise(0.0))
        return F.struct(
            F.when(total < target, state["tilt"]).otherwise(state["low"]).alias("low"),
            F.when(total > target, state["tilt"]).otherwise(state["high"]).alias("high"),
            state["tilt"].alias("tilt"),
            F.coalesce((target - total) / F.nullif(slope, F.lit(0.0)), F.lit(1e9)).alias("newton"),
            (total == target).alias("exact"))

    def moved(at):
        next_ = at["tilt"] + at["newton"]
        tilt = F.when(at["exact"], at["tilt"]).when(
            (next_ >= at["low"]) & (next_ <= at["high"]), next_).otherwise((at["low"] + at["high"]) / 2)
        return F.struct(at["low"].alias("low"), at["high"].alias("high"), tilt.alias("tilt"))

    def move(state, _):  # a one-element array keeps what was measured, so it is not computed again
        return F.transform(F.array(measured(state)), moved)[0]

    start = F.struct(F.lit(-60.0).alias("low"), F.lit(60.0).alias("high"), F.lit(0.0).alias("tilt"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), start, move)["tilt"]


def _running(rows: DataFrame, order: list[Column], value: Column, name: str) -> DataFrame:
    """Sum of ``value`` over the rows of a source before each row, by size class, bucket, ``order``.

    Adds column ``name``.
    """
    keys = ["source_key", "size_class", "bucket"]
    # Dealt by all three keys: a join by source alone may have left a large source in one task.
    rows = rows.withColumn("_value", value).repartition(*keys)
    totals = rows.groupBy(*keys).agg(F.sum("_value").alias("_sum"))
    source = Window.partitionBy("source_key").orderBy("size_class", "bucket")
    totals = totals.select(*keys, (F.sum("_sum").over(source) - F.col("_sum")).alias("_before"))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("_within", F.sum("_value").over(within) - F.col("_value")).join(totals, keys).withColumn(
        name, F.col("_before") + F.col("_within")).drop("_value", "_within", "_before")


def _identity() -> Column:
    return F.xxhash64(F.struct("*"))


def mix(docs: DataFrame, targets: Callable[[DataFrame], DataFrame], key: str = "doc_id",
        text: str = "text", source: str = "source", prior: Column | None = None,
        cap: int = 2) -> DataFrame:
    """Choose how many copies of each document the mix reads.

    ``targets`` turns a table of ``source`` and ``source_size`` into one with ``target`` added.
    ``prior`` is a positive rate to stay close to, 1 by default. Returns one row per document: key,
    identity (a hash of the whole row), size, source_size, target, rate and copies (0 to ``cap``).

    NULL is a source of its own. Documents without words get no copy, nor do sources with target 0.
    Repeated rows get equal numbers of copies. Ties are broken by the identity, so the same table
    gives the same copies again. Only these narrow columns are shuffled, never the texts.
    """
    steps = F.round(F.log2(prior) * PRIOR_STEPS) if prior is not None else F.lit(0.0)
    keys = ["key", "source_key", "identity", "size", "steps"]
    rows = stored(docs.select(
        F.col(key).alias("key"),
        F.struct(F.col(source).isNull().alias("missing"),
                 F.coalesce(F.col(source).cast("string"), F.lit("")).alias("name")).alias("source_key"),
        _identity().alias("identity"), word_count(F.col(text)).alias("size"),
        F.coalesce(steps, F.lit(0.0)).alias("steps")).groupBy(*keys).agg(F.count("*").alias("repeats")))
    rows = rows.withColumns({"prior": F.pow(F.lit(2.0), F.col("steps") / PRIOR_STEPS),
                             "words": F.col("size") * F.col("repeats")})
    cells = rows.groupBy("source_key", "prior").agg(F.sum("words").alias("words"))
    sources = cells.groupBy("source_key").agg(
        F.sum("words").alias("source_size"),
        F.sort_array(F.collect_list(F.struct("prior", F.col("words").cast("double").alias("words")))).alias("cells"))
    goals = targets(sources.select(
        F.when(~F.col("source_key.missing"), F.col("source_key.name")).alias("source"), "source_size"))
    goals = goals.select(F.struct(F.col("source").isNull().alias("missing"),
                                  F.coalesce("source", F.lit("")).alias("name")).alias("source_key"), "target")
    solved = stored(sources.join(goals, "source_key").select(
        "source_key", "source_size", "target",
        F.when(F.col("target") > 0, _tilt(F.col("cells"), F.col("target"), float(cap))).alias("tilt")))
    rate = F.least(F.lit(float(cap)), F.col("prior") * F.exp("tilt"))
    rows = rows.join(solved, "source_key").withColumn(
        "rate", F.when(F.col("size") == 0, 0.0).otherwise(F.coalesce(rate, F.lit(0.0))))
    return _rounded(rows, cap).select(
        F.col("key").alias(key), "identity", "size", "source_size", "target", "rate", "copies",
        F.explode(F.sequence(F.lit(1), F.col("repeats"))).alias("repeat")).drop("repeat")


def _rounded(rows: DataFrame, cap: int) -> DataFrame:
    """``rows`` with whole ``copies`` whose words come near each source's target."""
    size_class = F.floor(F.log2(F.greatest(F.col("words"), F.lit(1))) * CLASSES_PER_DOUBLING)
    # Rates are summed in millionths: whole numbers, so the order of adding cannot matter.
    rows = rows.withColumns({"size_class": -size_class, "bucket": F.pmod("identity", F.lit(BUCKETS)),
                             "parts": F.round(F.col("rate") * 1e6).cast("long")})
    rows = _running(rows, [F.col("words").desc(), F.col("identity")], F.col("parts"), "before")
    upto = [F.floor((total + 500_000) / 1e6)
            for total in (F.col("before"), F.col("before") + F.col("parts"))]
    rows = stored(rows.withColumn("copies", F.least(upto[1] - upto[0], F.lit(cap)).cast("long")).drop("before"))
    taken = rows.groupBy("source_key").agg(F.sum(F.col("copies") * F.col("words")).alias("taken"))
    rows = rows.join(taken, "source_key").withColumn("missing", F.round(F.col("target") - F.col("taken")))
    # One copy more or less of small documents, the smallest first, while they fit what is missing.
    more = F.col("missing") > 0
    free = F.when(more, F.col("copies") < cap).otherwise(F.col("copies") > 0) & (F.col("words") > 0)
    rows = rows.withColumns({"free": free, "size_class": size_class})
    rows = _running(rows, [F.col("words"), F.col("identity")],
                    F.when(F.col("free"), F.col("words")).otherwise(0), "filled")
    fits = F.col("free") & (F.col("filled") + F.col("words") <= F.abs("missing"))
    return rows.withColumn("copies", F.col("copies") + F.when(~fits, 0).when(more, 1).otherwise(-1))


def mixed(docs: DataFrame, targets: Callable[[DataFrame], DataFrame], **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as many times as it has copies."""
    chosen = mix(docs, targets, **options).where("copies > 0").select("identity", "copies").distinct()
    rows = docs.select(F.struct("*").alias("row"), _identity().alias("identity"))
    return rows.join(chosen, "identity").select(
        "row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).select("row.*")
