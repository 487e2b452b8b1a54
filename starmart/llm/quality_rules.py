"""Quality rules: text statistics, fixed base rules and a decision list learned from labels.

Sequential covering learns the list. Each turn grows a conjunction of thresholds on one part of the
labelled statistics until it covers hardly any good text, prunes it on the other part, and removes what the
finished rule covers. A rule reads like ``n_symbols / n_words >= 0.31``, and the list becomes one Spark
conditional expression in which the first rule that holds decides.

Only the labelled statistics reach the driver: ``max_labelled`` rows of a few numbers at most.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

WINDOW = 8
FACTOR = np.uint64(0x9E3779B97F4A7C15)
SYMBOLS = b"#*$%&|<>"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = b"0123456789"
MARKS = b"!\"'()+,-./:;=?@[\\]^_`{}~"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_lines",
              "n_upper", "n_digits", "n_marks")
#: What the learned thresholds are set on, as SQL (and pandas) over the statistics. No text passes the base rules without words.
FEATURES = (
    "n_words", "word_chars / n_words", "n_symbols / n_words", "n_marks / n_words", "n_upper / word_chars",
    "n_digits / word_chars", "n_distinct_words / n_words", "n_repeat_words / n_words", "n_dup_lines / n_lines",
    "n_words / n_lines",
)
MIN_WORDS, MAX_REPEAT_PERCENT = 20, 30
#: A rule needs this share of bad texts among those it covers in the pruning part.
LEAST_PRECISION = 0.9


def _repeated(ids: np.ndarray) -> int:
    """Words that lie in a window of ``WINDOW`` words found at least twice, the first place included."""
    count = len(ids) - WINDOW + 1
    if count < 2:
        return 0
    mixed = np.zeros(count, np.uint64)
    for at in range(WINDOW):
        mixed = (mixed ^ ids[at:at + count]) * FACTOR
        mixed ^= mixed >> np.uint64(29)
    order = np.argsort(mixed, kind="stable")
    same = mixed[order[1:]] == mixed[order[:-1]]
    first, second = order[:-1][same], order[1:][same]
    if any((ids[first + at] != ids[second + at]).any() for at in range(WINDOW)):
        # Two different windows share a number: compare the windows themselves.
        windows = np.lib.stride_tricks.sliding_window_view(ids, WINDOW)
        order = np.lexsort(windows.T)
        same = (windows[order[1:]] == windows[order[:-1]]).all(axis=1)
        first, second = order[:-1][same], order[1:][same]
    edges = np.zeros(len(ids) + 1, np.int64)
    starts = np.union1d(first, second)
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def _count(text: bytes, letters: bytes) -> int:
    return len(text) - len(text.translate(None, letters))


def text_statistics(text: str | None) -> tuple[int, ...]:
    """``STATISTICS`` of a whole text; NULL has none of anything. Only ASCII white space parts words."""
    plain = (text or "").encode()
    words = plain.split()
    if not words:
        return (0,) * 2 + (_count(plain, SYMBOLS),) + (0,) * 7
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.uint64, len(words))
    lines = [line for line in plain.split(b"\n") if line.strip()]
    white = len(plain) - sum(map(len, words))
    return (len(words), len(text) - white, _count(plain, SYMBOLS), len(lines) - len(set(lines)),
            _repeated(ids) if len(numbers) < len(words) else 0, len(numbers), len(lines),
            _count(plain, UPPER), _count(plain, DIGITS), _count(plain, MARKS))


@F.arrow_udf(StructType([StructField(name, LongType()) for name in STATISTICS]))
def statistics(texts: pa.Array) -> pa.Array:
    found = np.array([text_statistics(text.as_py()) for text in texts], np.int64).reshape(-1, len(STATISTICS))
    return pa.StructArray.from_arrays([pa.array(column) for column in found.T], list(STATISTICS))


@dataclass(frozen=True)
class Condition:
    """A threshold on a feature: at least, or less than, ``value``."""

    feature: str
    at_least: bool
    value: float

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<'} {self.value!r}"

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        values = rows[self.feature].to_numpy()
        return values >= self.value if self.at_least else values < self.value


Rule = tuple[Condition, ...]


def _covered(rule: Rule, rows: pd.DataFrame) -> np.ndarray:
    held = np.ones(len(rows), bool)
    for condition in rule:
        held &= condition.holds(rows)
    return held


def _best_condition(rows: pd.DataFrame, bad: np.ndarray) -> Condition | None:
    """The threshold that gains most: bad texts kept, times the rise of their share in bits."""
    best, before = (1e-9, None), np.log2(bad.mean())
    for feature in FEATURES:
        order = np.argsort(rows[feature].to_numpy(), kind="stable")
        values, hits = rows[feature].to_numpy()[order], np.cumsum(bad[order])
        cuts = np.flatnonzero(values[1:] > values[:-1])
        for at_least in (False, True):
            kept = hits[-1] - hits[cuts] if at_least else hits[cuts]
            total = len(values) - cuts - 1 if at_least else cuts + 1
            gain = np.where(kept > 0, kept * (np.log2(np.maximum(kept, 1) / total) - before), 0.0)
            if len(gain) and gain.max() > best[0]:
                cut = cuts[int(gain.argmax())]
                best = gain.max(), Condition(feature, at_least, float((values[cut] + values[cut + 1]) / 2))
    return best[1]


def _grown(rows: pd.DataFrame, bad: np.ndarray) -> Rule:
    """Add thresholds until only bad texts are left, or none helps."""
    rule: Rule = ()
    while bad.any() and not bad.all() and (condition := _best_condition(rows, bad)):
        rule, held = (*rule, condition), condition.holds(rows)
        rows, bad = rows[held], bad[held]
    return rule


def _pruned(rule: Rule, rows: pd.DataFrame, bad: np.ndarray) -> tuple[Rule, float]:
    """The beginning of ``rule`` that tells best on unseen rows, and its share of bad texts there."""
    def worth(part: Rule) -> tuple[float, int]:
        held = _covered(part, rows)
        hits, all_held = int(bad[held].sum()), int(held.sum())
        return (2 * hits - all_held) / max(all_held, 1), -len(part)

    kept = max((rule[:size] for size in range(1, len(rule) + 1)), key=worth)
    held = _covered(kept, rows)
    return kept, float(bad[held].mean()) if held.any() else 0.0


def learn(rows: pd.DataFrame, bad: np.ndarray) -> list[Rule]:
    """An ordered list of rules that recognise bad texts; no rules without examples of both kinds.

    Every third row prunes, the others grow, so the order of ``rows`` must not depend on the labels.
    """
    rules: list[Rule] = []
    pruning = np.arange(len(rows)) % 3 == 2
    while bad[~pruning].any() and not bad.all():
        rule = _grown(rows[~pruning], bad[~pruning])
        if not rule:
            break
        rule, precision = _pruned(rule, rows[pruning], bad[pruning])
        if precision < LEAST_PRECISION:
            break
        rules.append(rule)
        left = ~_covered(rule, rows)
        rows, bad, pruning = rows[left], bad[left], pruning[left]
    return rules


def _base_failed(found: str) -> Column:
    return (F.col(f"{found}.n_words") < MIN_WORDS) | (
        100 * F.col(f"{found}.n_repeat_words") > MAX_REPEAT_PERCENT * F.col(f"{found}.n_words"))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
          max_labelled: int = 50_000) -> list[Rule]:
    """Learn rules from ``labels`` (0 is a bad text, 1 a good one) of documents that pass the base rules.

    At most ``max_labelled`` labels are used, chosen by a hash of their key; NULL labels and keys are left out.
    """
    mix = F.xxhash64(F.col(key).cast("string"))
    chosen = (labels.select(F.col(key).alias("key"), F.col(label).alias("label"), mix.alias("mix"))
              .where("key is not null and label is not null").orderBy("mix", "key", "label").limit(max_labelled))
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    # The chosen labels are small by their limit, so the texts are not shuffled. Thresholds are set on few rows, so
    # these are cut down here: Spark would move a filter on statistics before the join and count in every text.
    rows = texts.join(F.broadcast(chosen), "key").select("mix", "key", "label", statistics("text").alias("found")).select(
        "mix", "key", "label", "found.*").toPandas()
    rows = rows[(rows["n_words"] >= MIN_WORDS) & (100 * rows["n_repeat_words"] <= MAX_REPEAT_PERCENT * rows["n_words"])]
    rows = rows.assign(**{feature: rows.eval(feature).astype(float) for feature in FEATURES if feature not in STATISTICS})
    rows = rows.sort_values(["mix", "key", "label", *FEATURES], ignore_index=True)
    return learn(rows, rows["label"].to_numpy() == 0)


def verdict(rules: list[Rule]) -> Column:
    """The text of the first rule that holds, over columns named as ``STATISTICS``; NULL if none does."""
    chosen = F.lit(None).cast("string")
    for rule in reversed(rules):
        said = " and ".join(map(str, rule))
        chosen = F.when(F.expr(said), F.lit(said)).otherwise(chosen)
    return chosen


def judge(docs: DataFrame, rules: list[Rule], text: str = "text") -> DataFrame:
    """Every row of ``docs`` as ``row``, its statistics, ``base_failed``, ``rejected_by`` and ``kept``.

    ``rejected_by`` is the learned rule that turned a text away, NULL if none did or the base rules already
    failed. NULL, empty and blank texts fail the base rules. Repeated rows are judged alike.
    """
    found = docs.select(F.struct("*").alias("row"), statistics(F.col(text)).alias("found"))
    judged = found.select("row", "found.*", _base_failed("found").alias("base_failed"))
    judged = judged.withColumn("rejected_by", F.when(~F.col("base_failed"), verdict(rules)))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull())
