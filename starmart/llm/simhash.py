"""SimHash near-duplicates: 64-bit fingerprints linked at a few differing bits.

A document's fingerprint takes, bit by bit, the majority of its word shingles' XXH64 hashes.
Fingerprints are joined as a binary trie with itself: pairs of trie nodes are walked down together,
the bits in which they differ are added up, and a pair over the error budget is dropped with
everything below it.

To spread the walk, the 64 bits are cut into more blocks than the budget. Two linked fingerprints
agree wholly on some of the blocks, so each choice of agreeing blocks gives one trie whose first levels
must match exactly, and the subtrees below those levels are dealt out over the cluster. A subtree
returns each fingerprint's link to the smallest member it is connected with, never all pairs: node pairs
that lie in one component already are dropped, which keeps large groups of near copies cheap.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from starmart.llm.components import connected_components
from starmart.llm.tables import stored

SEED = 42
#: Node pairs of one trie walked at a time; the rest waits on a stack.
PAIRS_AT_ONCE = 200_000


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of one UTF-8 text as a signed 64-bit integer; 0 for a text without words."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[at:] for at in range(shingle)))) if len(words) >= shingle else [
        b" ".join(words)]
    hashes = np.array([xxh64_intdigest(gram, SEED) for gram in grams], ">u8")
    ones = np.zeros(64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1)
        ones += np.ones(len(bits), np.float32) @ bits.astype(np.float32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """Fingerprint column of whole texts: white-space words, A-Z lower-cased."""

    @F.arrow_udf(LongType())
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(value.as_py() or b"", shingle) for value in texts), pa.int64())

    return simhash(text.cast("binary"))


def _labelled(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Component labels (smallest member) after linking ``left`` to ``right``."""
    while True:
        a, b = labels[left], labels[right]
        open_ = a != b
        if not open_.any():
            return labels
        parent = np.arange(len(labels))
        np.minimum.at(parent, np.maximum(a, b)[open_], np.minimum(a, b)[open_])
        while (parent[parent] != parent).any():
            parent = parent[parent]
        labels = parent[labels]


def trie_components(values: np.ndarray, exact_bits: int, budget: int) -> np.ndarray:
    """Walk the trie of sorted distinct ``values`` against itself; returns component labels.

    Values are linked if their first ``exact_bits`` bits agree and at most ``budget`` others differ.
    A trie node is a range of the sorted values, split by its next bit.
    """
    count = len(values)
    labels = np.arange(count)
    prefix = values >> np.uint64(64 - exact_bits)
    first = np.flatnonzero(np.concatenate(([True], prefix[1:] != prefix[:-1])))
    last = np.append(first[1:], count)
    ones: dict[int, np.ndarray] = {}
    several = last - first > 1
    first, last = first[several], last[several]
    stack = [(exact_bits, first, last, first, last, np.zeros(len(first), np.int8))]
    while stack:
        depth, a, b, c, d, differ = stack.pop()
        # Drop pairs whose nodes lie in one component already.
        changes = np.concatenate(([0], np.cumsum(labels[1:] != labels[:-1])))
        joined = (labels[a] == labels[c]) & (changes[a] == changes[b - 1]) & (changes[c] == changes[d - 1])
        a, b, c, d, differ = (x[~joined] for x in (a, b, c, d, differ))
        if len(a) > PAIRS_AT_ONCE:
            half = len(a) // 2
            stack.append((depth, *(x[half:] for x in (a, b, c, d, differ))))
            stack.append((depth, *(x[:half] for x in (a, b, c, d, differ))))
            continue
        if not len(a):
            continue
        leaves = (b - a == 1) & (d - c == 1)
        if leaves.any():
            left, right = a[leaves], c[leaves]
            near = np.bitwise_count(values[left] ^ values[right]) <= budget
            labels = _labelled(labels, left[near], right[near])
            a, b, c, d, differ = (x[~leaves] for x in (a, b, c, d, differ))
        if depth == 64 or not len(a):
            continue
        if depth not in ones:
            bit = (values >> np.uint64(63 - depth)) & np.uint64(1)
            ones[depth] = np.concatenate(([0], np.cumsum(bit, dtype=np.int64)))
        total = ones[depth]
        split_a, split_c = b - (total[b] - total[a]), d - (total[d] - total[c])
        same = (a == c)
        pairs = []
        for lo1, hi1, lo2, hi2, extra, keep in (
                (a, split_a, c, split_c, 0, None), (split_a, b, split_c, d, 0, None),
                (a, split_a, split_c, d, 1, None), (split_a, b, c, split_c, 1, ~same)):
            here = (hi1 > lo1) & (hi2 > lo2) & (differ + extra <= budget)
            here &= ~((lo1 == lo2) & (hi1 - lo1 == 1))
            if keep is not None:
                here &= keep
            pairs.append([x[here] for x in (lo1, hi1, lo2, hi2, differ + np.int8(extra))])
        stack.append((depth + 1, *(np.concatenate(x) for x in zip(*pairs))))
    return labels


def _tables(count: int, budget: int) -> list[tuple[list[tuple[int, int]], int]]:
    """Block orders whose first blocks must agree: (offset, width) of the blocks, and exact bits.

    More fingerprints take more agreeing bits, at the price of more tables.
    """
    agree = 1 if count < 1 << 22 else 2 if count < 1 << 32 else 3
    blocks = budget + agree
    edges = [64 * at // blocks for at in range(blocks + 1)]
    spans = [(64 - stop, stop - start) for start, stop in zip(edges, edges[1:])]
    tables = []
    for chosen in itertools.combinations(range(blocks), agree):
        order = [*chosen, *(at for at in range(blocks) if at not in chosen)]
        tables.append(([spans[at] for at in order], sum(spans[at][1] for at in chosen)))
    return tables


def _rearranged(value: Column, spans: list[tuple[int, int]]) -> Column:
    """``value`` with its blocks in the order of ``spans``, the first on top."""
    out, top = F.lit(0).cast("long"), 64
    for offset, width in spans:
        top -= width
        mask = (1 << width) - 1 if width < 64 else -1
        block = F.shiftrightunsigned(value, offset).bitwiseAND(F.lit(mask).cast("long"))
        out = out.bitwiseOR(F.shiftleft(block, top))
    return out


def links(prints: DataFrame, count: int, budget: int = 3) -> DataFrame:
    """Links (``left`` > ``right``, unsigned order aside) that connect near fingerprints.

    ``prints`` has distinct values in column ``print``. Per trie, each fingerprint is linked to one
    member of its component, which is enough to connect all that are linked.
    """
    tables = _tables(count, budget)
    exact = {number: bits for number, (_, bits) in enumerate(tables)}
    copies = F.explode(F.array(*(
        F.struct(F.lit(number).alias("trie"), _rearranged(F.col("print"), spans).alias("value"),
                 F.shiftrightunsigned(_rearranged(F.col("print"), spans), 64 - bits).alias("subtree"))
        for number, (spans, bits) in enumerate(tables))))
    dealt = prints.select("print", copies.alias("copy")).select("print", "copy.*").repartition(
        "trie", "subtree").select("trie", "value", "print")

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        tries, values, names = (column.to_numpy() for column in pa.Table.from_batches(held).columns)
        for number in np.unique(tries):
            mine = tries == number
            value, name = values[mine].view(np.uint64), names[mine]
            order = np.argsort(value)
            labels = trie_components(value[order], exact[int(number)], budget)
            linked = np.flatnonzero(labels != np.arange(len(labels)))
            name = name[order]
            yield pa.RecordBatch.from_arrays(
                [pa.array(name[linked]), pa.array(name[labels[linked]])], ["left", "right"])

    return dealt.mapInArrow(walk, "left long, right long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """Per row of ``docs``: the key, its fingerprint ``print`` and ``component``.

    ``component`` is the smallest key reachable over links of at most ``max_bits`` differing bits.
    NULL, empty and blank texts have fingerprint 0 and are linked like any other. Rows with a NULL
    key keep a component; it is NULL only where no member has a key. Repeated rows are kept. Other
    columns are left out.
    """
    rows = stored(docs.select(F.col(key).alias("key"), fingerprints(F.col(text), shingle).alias("print")))
    groups = stored(rows.groupBy("print").agg(F.min("key").alias("smallest")))
    found = links(groups.select("print"), groups.count(), max_bits)
    linked = connected_components(found)
    # Fingerprints without a link are a component of their own.
    members = groups.join(linked.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "smallest", F.coalesce("component", "print").alias("root"))
    least = members.groupBy("root").agg(F.min("smallest").alias("component"))
    named = members.join(least, "root").select("print", "component")
    return rows.join(named, "print").select(F.col("key").alias(key), "print", "component")


def one_of_each(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest key.

    Of repeated rows with that key one stays, the first by its columns' hash. Where no document of
    a group has a key, one of them stays as well. Columns are returned unchanged.
    """
    spark_row = docs.select(F.struct("*").alias("row"), F.xxhash64(F.struct("*")).alias("row_hash"),
                            F.col(key).alias("key"))
    text = options.pop("text", "text")
    rows = spark_row.select("row", F.struct(F.col("key").isNull().alias("keyless"), "key", "row_hash").alias("rank"),
                            F.col(f"row.{text}").alias("text"))
    # The rank is unique up to identical rows, so it serves as the key of the components.
    found = near_duplicates(rows, key="rank", text="text", **options)
    kept = found.select(F.col("component").alias("rank")).distinct()
    first = rows.join(kept, "rank", "left_semi")
    return first.dropDuplicates(["rank"]).select("row.*")
