"""Secret scans: candidate strings by pattern, false alarms removed by a random forest.

Candidates are long strings of letters and digits. What tells a credential from a checksum, a file name or an
identifier is measured for each: length, how often it changes between digits, small and capital letters,
how much of it common words cover, whether it lies in a path, and the words before it. The forest learns from
labelled findings, given as short texts. All of it runs as SQL functions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import stored

#: The slashes after a URL's scheme are no part of it.
CANDIDATE = r"(?!//)(?<!:/)[A-Za-z0-9+/_.~-]{16,}={0,2}"
#: A mail address. What stands before the @ of a URL is a login instead.
MAIL = r"""(?<!://[^\s/@"'<>]{0,200})[A-Za-z0-9._%+~-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"""
#: Characters before a candidate that tell what it is; a line without white space may hold many others.
NEAR = 40
#: Words before a credential, and before strings that look like one.
SECRET_WORDS = "token|secret|passw|pwd|api|key|auth|bearer|credential|private|access"
HARMLESS_WORDS = "commit|sha\\d*|md5|checksum|digest|hash|revision|rev|uuid|guid|etag|build|version|image|file|page|order|ticket|id"
#: Common parts of names and paths.
COMMON_WORDS = ("example sample test user page file image static assets content index main config data build release version "
                "document article news blog post download upload public local home http www com org net html json mail "
                "name time date list view item the and for with from this that").split()
FEATURES = ["length", "digit_share", "changes", "case_changes", "variety", "hex", "word_cover", "path_parts", "assigned",
            "login", "secret_near", "harmless_near"]


def candidates(rows: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """Candidate strings of whole texts with ``keep`` columns, place (word number) and features.

    Only texts that match the pattern are cut into words. A candidate has a digit and a letter and is no
    part of a mail address.
    """
    rows = rows.select(*keep, F.col(text).alias("_text")).where(F.col("_text").rlike(CANDIDATE))
    words = rows.withColumn("_words", F.split("_text", r"\s+")).drop("_text")
    at = F.filter(F.transform("_words", lambda word, number: F.when(
        word.rlike(CANDIDATE) & word.rlike("[0-9]") & word.rlike("[A-Za-z]"), number)), lambda n: n.isNotNull())
    found = words.select(*keep, "_words", F.explode(at).alias("place"))
    start = F.greatest(F.col("place") - 3, F.lit(0))
    found = found.select(*keep, "place", F.try_element_at("_words", F.col("place") + 1).alias("word"),
                         F.lower(F.array_join(F.slice("_words", start + 1, F.col("place") - start), " ")).alias("before"))
    found = found.select(*keep, "place", "word", "before", F.explode(F.regexp_extract_all(
        F.when(F.col("word").contains("@"), F.regexp_replace("word", MAIL, " ")).otherwise(F.col("word")), F.lit(CANDIDATE), F.lit(0))).alias("candidate"))
    return _measured(found.where(F.col("candidate").rlike("[0-9]") & F.col("candidate").rlike("[A-Za-z]")))


def _share(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)) / F.length(text)


def _measured(found: DataFrame) -> DataFrame:
    value = F.col("candidate")
    near = F.right(F.concat_ws(" ", "before", F.lower(F.expr("substring_index(word, candidate, 1)"))), F.lit(NEAR))
    path = F.concat(F.regexp_extract(near, r"""[^\s"'=,;]*$""", 0), value)
    uncovered = F.length(F.regexp_replace(F.lower(value), "|".join(COMMON_WORDS), ""))
    features = {
        "length": F.length(value), "digit_share": _share(value, "[0-9]"),
        "changes": _share(value, "(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]"),
        "case_changes": _share(value, "(?<=[a-z])[A-Z]|(?<=[A-Z])[a-z]"),
        "variety": F.size(F.array_distinct(F.split(value, ""))) / F.length(value),
        "hex": value.rlike("^[0-9a-fA-F]+$"), "word_cover": 1 - uncovered / F.length(value),
        "path_parts": F.regexp_count(path, F.lit("[/.]")), "assigned": near.rlike("[=:]\\s*[\"'(]*$"),
        "login": F.col("word").contains(F.concat(value, F.lit("@"))),
        "secret_near": near.rlike(SECRET_WORDS), "harmless_near": near.rlike(rf"\b(?:{HARMLESS_WORDS})\b")}
    return found.withColumns({name: column.cast("double") for name, column in features.items()})


def _vectors(found: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep").transform(found)


def train(findings: DataFrame, text: str = "text", label: str = "is_secret", trees: int = 30,
          max_findings: int = 20_000) -> RandomForestClassificationModel | None:
    """A forest from labelled findings: a short text around one candidate, and 1 for a credential.

    At most ``max_findings`` are used, chosen by a hash of their text. Texts without a candidate and NULL
    labels are left out. Without any finding there is no forest: None.
    """
    bounded = findings.where(F.col(label).isNotNull()).orderBy(F.xxhash64(text), text).limit(max_findings)
    rows = _vectors(candidates(bounded, text, [label])).select("features", F.col(label).cast("double").alias("label"))
    # Each step of the training reads these rows again, and not the texts they come from.
    rows = stored(rows)
    if rows.isEmpty():
        return None
    return RandomForestClassifier(numTrees=trees, maxDepth=8, seed=42).fit(rows)


def find_secrets(docs: DataFrame, forest: RandomForestClassificationModel | None, key: str = "doc_id", text: str = "text",
                 threshold: float = 0.5) -> DataFrame:
    """Every candidate of whole texts with its probability and verdict.

    Returns the key, place (number of its word), length, a SHA-256 of the candidate instead of the
    candidate itself, probability and is_secret. NULL and empty texts have none; repeated rows repeat theirs.
    Without a forest candidates have neither probability nor verdict.
    """
    keyed = docs.select(F.col(key).alias("_key"), F.col(text).alias("_source"))
    scored, probability = candidates(keyed, "_source", ["_key"]), F.lit(None).cast("double")
    if forest:
        scored, probability = forest.transform(_vectors(scored)), vector_to_array("probability")[1]
    return scored.select(F.col("_key").alias(key), "place", F.col("length").cast("int").alias("length"),
                         F.sha2("candidate", 256).alias("candidate_sha256"), probability.alias("probability"),
                         (probability >= threshold).alias("is_secret"))
