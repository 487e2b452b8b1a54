"""Benchmark decontamination: find and remove test passages in training documents.

The benchmark's n-grams of normalised words form a hash set that is broadcast; every document's
words are scanned once, window by window. A window whose rolling hash is in the set is compared
word by word before it counts. Words are runs of digits, letters and non-ASCII characters with A-Z
lower-cased. An item with fewer words than a window is one window of its own length.

The broadcast set is bounded: a benchmark over ``block_bytes`` of text is scanned in several
blocks, and what one block found is written to shared storage before the next is sent out.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starmart.llm.tables import stored

#: Maps A-Z to a-z and every other ASCII character that is no digit or letter to a space.
FOLD = bytes(
    code + 32 if 65 <= code <= 90
    else code if 48 <= code <= 57 or 97 <= code <= 122 or code >= 128 else 32
    for code in range(256))
#: Masks that keep the first 0 to 8 bytes of a little-endian word.
KEEP = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
CHUNK_BYTES = 4_000_000
FILTER_BITS = 20
FACTOR = np.uint64(0x9E3779B97F4A7C15)
FOUND = "struct<n_words:bigint,n_hit:bigint,items:array<string>,spans:array<struct<start:int,stop:int>>>"
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))


def word_codes(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, stop and a 64-bit code of every word of folded ``data``.

    Equal words have equal codes (first and last eight bytes and the length, mixed); different
    words may share one, so a code only points to candidates.
    """
    padded = np.frombuffer(bytes(8) + data + b" " + bytes(8), np.uint8)
    inside = np.concatenate(([False], padded[8:-8] != 32))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, stop = edges[::2], edges[1::2]
    eight = np.lib.stride_tricks.as_strided(padded[:8].view("<u8"), (len(padded) - 7,), (1,))
    size = stop - start
    codes = (eight[start + 8] & KEEP[np.minimum(size, 8)]) * FACTOR
    codes ^= codes >> np.uint64(29)
    codes += np.where(size > 8, eight[stop], 0) + size.astype(np.uint64)
    codes *= FACTOR
    return start, stop, codes ^ (codes >> np.uint64(32))


class Windows:
    """The n-grams of benchmark items, by length: exact words, and a filter of their hashes."""

    def __init__(self, items: Iterable[tuple[str | None, bytes]], length: int):
        self.items: dict[int, dict[bytes, tuple]] = {}
        self.filters: dict[int, np.ndarray] = {}
        for item, text in items:
            words = text.translate(FOLD).split()
            if not words:
                continue
            size = min(length, len(words))
            windows = self.items.setdefault(size, {})
            for at in range(len(words) - size + 1):
                key = b" ".join(words[at:at + size])
                if item not in windows.get(key, ()):
                    windows[key] = (*windows.get(key, ()), item)
            _, _, codes = word_codes(b" ".join(words))
            seen = self.filters.setdefault(size, np.zeros(1 << FILTER_BITS, bool))
            seen[self.slots(codes, size)] = True

    @staticmethod
    def slots(codes: np.ndarray, size: int) -> np.ndarray:
        """The filter slot of each window of ``size`` words."""
        mixed, count = np.zeros(len(codes) - size + 1, np.uint64), len(codes) - size + 1
        for at in range(size):
            mixed += codes[at:at + count]
            mixed *= FACTOR
        return (mixed ^ (mixed >> np.uint64(31))) * FACTOR >> np.uint64(64 - FILTER_BITS)

    def scan(self, texts: list[bytes]) -> list[tuple[int, np.ndarray, set]]:
        """For each text its number of words, a flag per word (inside a window) and the items."""
        data = b" ".join(text.translate(FOLD) for text in texts)
        start, stop, codes = word_codes(data)
        offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        first = np.searchsorted(start, offsets)
        hit, found = np.zeros(len(start), bool), {}
        for size, windows in self.items.items():
            if len(codes) < size:
                continue
            likely = np.flatnonzero(self.filters[size][self.slots(codes, size)])
            rows = np.searchsorted(first, likely, "right") - 1
            likely, rows = (x[likely + size <= first[rows + 1]] for x in (likely, rows))
            for row, at in zip(rows.tolist(), likely.tolist()):
                words = data[start[at]:stop[at + size - 1]].split()
                items = windows.get(b" ".join(words))
                if items:
                    hit[at:at + size] = True
                    found.setdefault(row, set()).update(items)
        return [(int(b - a), hit[a:b], found.get(row, set()))
                for row, (a, b) in enumerate(zip(first, first[1:]))]


def _spans(hit: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.view(np.int8), [0]))))
    return [{"start": int(a), "stop": int(b)} for a, b in zip(edges[::2], edges[1::2])]


def _chunks(texts: list[bytes]) -> Iterable[list[bytes]]:
    chunk, held = [], 0
    for text in texts:
        chunk.append(text)
        held += len(text)
        if held > CHUNK_BYTES:
            yield chunk
            chunk, held = [], 0
    if chunk:
        yield chunk


def _scanner(shared):
    """An Arrow function over text and earlier findings, for the broadcast windows ``shared``."""

    @F.arrow_udf(FOUND)
    def scan(texts: pa.Array, before: pa.Array) -> pa.Array:
        rows = []
        earlier = before.to_pylist()
        for chunk in _chunks([text or b"" for text in texts.to_pylist()]):
            for count, hit, items in shared.value.scan(chunk):
                old = earlier[len(rows)]
                if old:
                    for span in old["spans"]:
                        hit[span["start"]:span["stop"]] = True
                    items = items.union(old["items"])
                rows.append((count, int(hit.sum()), list(items), _spans(hit) if hit.any() else []))
        columns = list(zip(*rows)) or [()] * 4
        return pa.StructArray.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
             pa.array(columns[2], pa.list_(pa.string())), pa.array(columns[3], SPANS)],
            ["n_words", "n_hit", "items", "spans"])

    return scan


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                  item_text: str = "text", length: int = 10,
                  block_bytes: int = 32_000_000) -> DataFrame:
    """Scan whole texts for benchmark passages; returns columns ``row`` and ``found``.

    ``row`` holds the input row as a struct, so no column name can clash. ``found`` holds n_words,
    n_hit (words inside a passage), items (ids of benchmark items found, as strings; a NULL item
    id appears as NULL) and spans of hit words. NULL and empty texts have no words; repeated rows are
    scanned alike; an empty or NULL benchmark finds nothing.
    """
    spark = docs.sparkSession
    source = benchmark.select(F.col(item).cast("string").alias("item"),
                              F.col(item_text).cast("binary").alias("text")).where("text is not null")
    total = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_bytes))
    rows = docs.select(F.struct("*").alias("row"), F.lit(None).cast(FOUND).alias("found"))
    for block in range(blocks):
        part = source.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        windows = Windows(((r["item"], bytes(r["text"])) for r in part.toLocalIterator()), length)
        scan = _scanner(spark.sparkContext.broadcast(windows))
        rows = rows.select("row", scan(F.col(f"row.{text}").cast("binary"), "found").alias("found"))
        if block < blocks - 1:
            rows = stored(rows)
    return rows


def item_list(found: Column) -> Column:
    """The found item ids, sorted as strings; a NULL id is left out."""
    return F.array_sort(F.array_compact(found["items"]))


def _without(text: bytes | None, spans: list[dict] | None) -> str | None:
    if text is None or not spans:
        return None if text is None else text.decode("utf-8", "replace")
    words = [(m.start(), m.end()) for m in re.finditer(rb"[^ ]+", text.translate(FOLD))]
    kept, at = [], 0
    for span in spans:
        kept.append(text[at:words[span["start"]][0]])
        at = words[span["stop"] - 1][1]
    return b"".join([*kept, text[at:]]).decode("utf-8", "replace")


@F.arrow_udf(StringType())
def cut_passages(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts without the words of ``spans`` and what lies between those words."""
    return pa.array(map(_without, texts.to_pylist(), spans.to_pylist()), pa.string())


def remove_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                    whole_documents: bool = True, **options) -> DataFrame:
    """``docs`` without contaminated documents, or without their benchmark passages alone.

    Documents without a passage are returned as they are.
    """
    rows = find_passages(docs, benchmark, text=text, **options)
    if whole_documents:
        return rows.where("found.n_hit = 0").select("row.*")
    clean = F.when(F.col("found.n_hit") == 0, F.col(f"row.{text}")).otherwise(
        cut_passages(F.col(f"row.{text}").cast("binary"), "found.spans"))
    return rows.select(F.col("row").withField(text, clean).alias("row")).select("row.*")
