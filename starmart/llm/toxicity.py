"""Toxicity by weak supervision: many voters, a generative label model, a linear classifier.

1. Voters look at a text and fire or not: public insult lexicons, lexicons mined from labelled
   documents, and patterns such as direct address and shouting.
2. The label model learns how often each voter fires on toxic and on clean texts from the votes of
   *all* documents, by expectation maximisation, anchored by the labelled ones. Voters that fire
   together more often than their accuracies explain share their weight.
3. Its posterior labels train a logistic regression over words, word beginnings and votes, which
   scores any text.

Only bounded tables reach the driver: vote patterns (2 to the number of voters at most), the strongest
``TERMS`` terms and ``max_labelled`` labelled documents' term numbers.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

from starmart.llm.tables import stored

TERMS = 4096
MINED_VOTERS = 8
WORDS = re.compile(r"[^\W\d_]+")
#: Insults in four languages, each list one voter.
LEXICONS = [
    "idiot moron stupid loser scum trash pathetic worthless disgusting clown dumb imbecile jerk filth vermin",
    "idiot trottel depp dummkopf versager abschaum widerlich wertlos arschloch blödmann schwachkopf ekelhaft",
    "idiot imbécile crétin abruti ordure minable débile connard salaud dégueulasse raclure",
    "idiota imbécil estúpido tonto basura escoria patético asqueroso cabrón inútil gilipollas",
]
#: Direct address before an insult, shouted words, and strings of exclamation marks.
PATTERNS = [
    re.compile(r"(?i)\b(?:you(?:'re| are)(?: an?| such an?)?|du bist(?: ein)?|tu es(?: une?)?|eres(?: una?)?)\s+\w+"),
    re.compile(r"\b[A-ZÀ-Þ]{4,}(?:\s+[A-ZÀ-Þ]{4,}){2,}"),
    re.compile(r"!{3,}"),
]
#: Strings whose terms a worker process remembers; a full cache starts anew.
CACHED_STRINGS = 300_000
VOTERS = len(LEXICONS) + MINED_VOTERS + len(PATTERNS)
#: What is assumed before any document is seen: share of toxic texts, and log odds of a lexicon's vote.
PRIOR, LEXICON_ODDS = 0.05, 5.0


@lru_cache(CACHED_STRINGS)
def terms_of(word: str) -> tuple[str, ...]:
    """A lower-case word and its beginnings of 4 to 6 letters, which catch inflected forms."""
    return (word, *(f"{word[:size]}*" for size in (4, 5, 6) if len(word) > size))


@F.arrow_udf(LongType())
def _copy_key(values: pa.Array) -> pa.Array:
    """The smallest checksum of a text's five-word shingles, which near copies mostly share."""
    def key(text: str | None) -> int:
        words = (text or "").lower().encode().split()
        return min((zlib.crc32(b" ".join(words[at:at + 5])) for at in range(max(1, len(words) - 4))))

    return pa.array([key(value.as_py()) for value in values], pa.int64())


@dataclass
class Model:
    """Term numbers, the voter of each mined or listed term, and the classifier's weights."""

    terms: dict[str, int]
    voters: dict[str, int]
    weights: np.ndarray | None = None
    bias: float = 0.0

    def __post_init__(self):
        self.forget()

    def forget(self) -> None:
        """Empty the cache: strings seen before, and what those with known terms tell."""
        self.seen: set[str] = set()
        self.telling: dict[str, tuple[list[int], int]] = {}
        self.telling_strings: set[str] = set()

    def _learn(self, strings: set[str]) -> None:
        if len(self.seen) > CACHED_STRINGS:
            self.forget()
        for string in strings:
            names = [name for word in WORDS.findall(string) for name in terms_of(word)]
            numbers, bits = [self.terms[name] for name in names if name in self.terms], 0
            for name in names:
                bits |= self.voters.get(name, 0)
            if numbers or bits:
                self.telling[string] = numbers, bits
                self.telling_strings.add(string)
        self.seen |= strings

    def features(self, text: str | None) -> tuple[int, set[int]]:
        """The votes of a text as bits, and the numbers of the known terms it holds."""
        votes, found = 0, set()
        if not text:
            return votes, found
        # White space parts words, so a text's words are those of its strings between white space.
        strings = set(text.lower().split())
        if not strings <= self.seen:
            # A full cache forgets this text's strings as well, so all of them are learned again.
            self._learn(strings if len(self.seen) > CACHED_STRINGS else strings - self.seen)
        for string in strings & self.telling_strings:
            numbers, bits = self.telling[string]
            found.update(numbers)
            votes |= bits
        for number, pattern in enumerate(PATTERNS, VOTERS - len(PATTERNS)):
            if pattern.search(text):
                votes |= 1 << number
        return votes, found

    def score(self, text: str | None) -> float:
        votes, found = self.features(text)
        columns = [*found, *(TERMS + bit for bit in range(VOTERS) if votes >> bit & 1)]
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[columns].sum(), -30, 30))))


def _term_counts(sample: DataFrame) -> DataFrame:
    """Toxic and clean labelled documents per term, combined in each task before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = Counter(), Counter()
        for batch in batches:
            for toxic, text in zip(*(column.to_pylist() for column in batch.columns)):
                words = set(WORDS.findall((text or "").lower()))
                totals[toxic].update(set().union(*map(terms_of, words)))
        names = list(totals[0].keys() | totals[1].keys())
        for at in range(0, len(names), 50_000):
            part = names[at:at + 50_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.string()), *(pa.array([totals[label][x] for x in part], pa.int64())
                                                for label in (1, 0))], ["term", "toxic", "clean"])

    counts = sample.select("toxic", "text").mapInArrow(count, "term string, toxic bigint, clean bigint")
    return counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _vocabulary(sample: DataFrame) -> Model:
    """The terms that tell toxic from clean best, and the lexicon voters."""
    totals = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    toxic, clean = (F.col(name) + 0.0 for name in ("toxic", "clean"))
    share = (totals.get(1, 0) + 0.5) / (totals.get(0, 0) + totals.get(1, 0) + 1.0)
    odds = F.log((toxic + 0.5) / (clean + 0.5)) - float(np.log(share / (1 - share)))
    # The likelihood ratio against chance, which has to beat the number of terms that are tried.
    evidence = 2 * (toxic * F.log(F.greatest(toxic, F.lit(0.5)) / (toxic + clean) / share)
                    + clean * F.log(F.greatest(clean, F.lit(0.5)) / (toxic + clean) / (1 - share)))
    scored = _term_counts(sample).where("toxic + clean >= 2").select(
        "term", odds.alias("odds"), evidence.alias("evidence"), F.count("*").over(Window.partitionBy()).alias("tried"))
    # Only terms that speak for toxic: an ordinary word proves nothing, whatever its language.
    best = scored.where("odds >= 1.5 and evidence >= 2 * ln(tried)").orderBy(
        F.desc("evidence"), "term").limit(TERMS).collect()
    voters: dict[str, int] = {}
    for number, words in enumerate(LEXICONS):
        for word in words.split():
            voters[word] = voters.get(word, 0) | 1 << number
    mined = [row["term"] for row in best if row["odds"] >= 2.5]
    for rank, term in enumerate(mined):
        voters[term] = voters.get(term, 0) | 1 << (len(LEXICONS) + rank % MINED_VOTERS)
    return Model({row["term"]: number for number, row in enumerate(best)}, voters)


def _bits(votes: np.ndarray) -> np.ndarray:
    return (votes[:, None] >> np.arange(VOTERS) & 1).astype(float)


def label_model(votes: np.ndarray, counts: np.ndarray, known: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Log odds of toxic: the prior's, then what each voter adds when silent and when firing.

    ``votes`` with ``counts`` are the vote patterns of all documents, ``known`` those of documents
    with ``labels``. Returns an array of shape (1 + voters, 2).
    """
    patterns = np.concatenate((_bits(votes), _bits(known)))
    mass = np.concatenate((counts.astype(float), np.ones(len(known))))
    share, weight = PRIOR, np.ones(VOTERS)
    fires = np.stack((np.full(VOTERS, 0.02), np.full(VOTERS, 0.3)))
    fires[:, -len(PATTERNS):] = [[0.05], [0.1]]
    for turn in range(60):
        if turn == 30:
            # Voters that agree beyond what the label explains share their weight.
            excess = np.zeros((VOTERS, VOTERS))
            for label, belief in enumerate((1 - toxic, toxic)):
                part = mass * belief
                rest = patterns - fires[label]
                spread = np.sqrt(np.clip(fires[label] * (1 - fires[label]), 1e-6, None))
                excess += part.sum() * np.clip(
                    (rest.T * part) @ rest / max(part.sum(), 1e-9) / np.outer(spread, spread), 0, 1) / mass.sum()
            np.fill_diagonal(excess, 0)
            weight = 1 / (1 + excess.sum(0))
        odds = np.log(share / (1 - share)) + (
            patterns * np.log(fires[1] / fires[0]) + (1 - patterns) * np.log((1 - fires[1]) / (1 - fires[0]))) @ weight
        toxic = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        toxic[len(votes):] = labels
        total = (mass * toxic).sum()
        share = (total + 20 * PRIOR) / (mass.sum() + 20)
        for label, belief in enumerate((1 - toxic, toxic)):
            part = mass * belief
            fires[label] = (part @ patterns + (0.02, 0.3)[label] * 4) / (part.sum() + 4)
        fires[1] = np.maximum(fires[1], fires[0])  # a voter may be useless, but never points to clean
    gain = np.stack((np.log((1 - fires[1]) / (1 - fires[0])), np.log(fires[1] / fires[0])), 1) * weight[:, None]
    return np.concatenate(([[np.log(share / (1 - share)), 0]], gain))


def _train(model: Model, found: list[np.ndarray], votes: np.ndarray, target: np.ndarray) -> None:
    """Logistic regression on posterior labels, drawn towards the lexicon voters' assumed odds."""
    start = np.zeros(TERMS + VOTERS)
    start[TERMS:TERMS + len(LEXICONS)] = LEXICON_ODDS
    weights, bias = start.copy(), np.log(PRIOR / (1 - PRIOR))
    if len(target):
        fired = [TERMS + np.flatnonzero(row) for row in _bits(votes)]
        columns = np.concatenate([np.concatenate(pair) for pair in zip(found, fired)]).astype(np.int64)
        rows = np.repeat(np.arange(len(found)), [len(a) + len(b) for a, b in zip(found, fired)])
        first, second = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
        for step in range(1, 301):
            odds = bias + np.bincount(rows, weights[columns], len(found))
            error = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - target
            slope = np.append(np.bincount(columns, error[rows], len(weights)) + 0.5 * (weights - start), error.sum())
            first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
            move = 0.05 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
            weights, bias = weights - move[:-1], bias - move[-1]
    model.weights, model.bias = weights, float(bias)


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
        max_labelled: int = 20_000) -> Model:
    """Learn a toxicity model from ``docs`` and the ``labels`` (0 or 1) of some of them.

    At most ``max_labelled`` labelled documents are used, chosen by a hash of their key; their keys are
    broadcast. NULL keys and labels are left out, and of repeated labels the largest counts. Without
    any labelled document the public lexicons decide.
    """
    spark = docs.sparkSession
    chosen = labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1)).groupBy(F.col(key).alias("key")).agg(
        F.max(label).cast("int").alias("toxic")).orderBy(F.xxhash64("key"), "key").limit(max_labelled)
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    # Copies of one document are one piece of evidence.
    sample = stored(texts.join(F.broadcast(chosen), "key").groupBy("toxic", _copy_key("text").alias("copy_key")).agg(
        F.min("text").alias("text")).select("toxic", "text"))
    model = _vocabulary(sample)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(IntegerType())
    def votes(values: pa.Array) -> pa.Array:
        return pa.array([shared.value.features(value.as_py())[0] for value in values], pa.int32())

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [shared.value.features(value.as_py()) for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int32()), pa.array([row[0] for row in rows], pa.int32()),
                 pa.array([sorted(row[1]) for row in rows], pa.list_(pa.int32()))], ["toxic", "votes", "terms"])

    patterns = texts.select(votes("text").alias("votes")).groupBy("votes").count().collect()
    known = sample.mapInArrow(features, "toxic int, votes int, terms array<int>").collect()
    known.sort(key=lambda row: (row["votes"], row["terms"], row["toxic"]))
    patterns.sort()
    fired = np.array([row["votes"] for row in known], np.int64)
    gold = np.array([row["toxic"] for row in known], float)
    gains = label_model(np.array([row["votes"] for row in patterns], np.int64),
                        np.array([row["count"] for row in patterns], np.int64), fired, gold)
    seen = _bits(fired)
    odds = gains[0, 0] + (1 - seen) @ gains[1:, 0] + seen @ gains[1:, 1]
    # A given label is one more voter, right nineteen times in twenty.
    odds += np.where(gold == 1, 1, -1) * np.log(19)
    _train(model, [np.array(row["terms"], np.int64) for row in known], fired,
           1 / (1 + np.exp(-np.clip(odds, -30, 30))))
    model.forget()
    return model


def toxicity(docs: DataFrame, model: Model, text: Column) -> Column:
    """Score column, 0 to 1, of whole texts; NULL and empty texts get the score of a text without terms."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(DoubleType())
    def score(values: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(value.as_py()) for value in values], pa.float64())

    return score(text)


def without_toxic(docs: DataFrame, model: Model, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, unchanged."""
    rows = docs.select(F.struct("*").alias("row"), toxicity(docs, model, F.col(text)).alias("score"))
    return rows.where(F.col("score") < threshold).select("row.*")
