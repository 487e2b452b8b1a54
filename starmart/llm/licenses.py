"""License scans: winnowed fingerprints pick candidates, banded alignment measures the match.

Templates of license texts and notices are cut into five-word windows; of every four neighbouring window
hashes the smallest is kept in an inverted index. A document's windows look up the index; hits on nearby
diagonals point to one occurrence, whose words are then aligned with the template's: within a band for
notices, by longest common runs for full texts, where whole sentences may differ. The result is the share of
the template that matched and the words it spans. Of similar licenses the one with fewest unmatched words wins.
"""

from __future__ import annotations

from collections import Counter
from difflib import SequenceMatcher
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.decontamination import FACTOR, FOLD, word_codes

GRAM, WINNOW, BAND = 5, 4, 8
#: Templates of more words are full texts: a tenth of their fingerprints must occur, and runs of this many words count.
LONG, RUN = 100, 3
FOUND = "array<struct<license:string,coverage:double,start:int,stop:int>>"


def templates(folder: str | None = None) -> dict[str, str]:
    """Template texts by license name: one .txt file each; blank lines part alternative texts.

    Files in the folder ``full`` are full license texts, each one template.
    """
    root = Path(folder) if folder else Path(__file__).with_name("license_texts")
    whole = {f"{path.stem}#full": path.read_text(encoding="utf-8") for path in sorted(root.glob("full/*.txt"))}
    return whole | {f"{path.stem}#{number}" if number else path.stem: text
            for path in sorted(root.glob("*.txt"))
            for number, text in enumerate(path.read_text(encoding="utf-8").split("\n\n")) if text.strip()}


def gram_codes(codes: np.ndarray) -> np.ndarray:
    mixed = np.zeros(max(0, len(codes) - GRAM + 1), np.uint64)
    for at in range(GRAM):
        mixed = (mixed + codes[at:at + len(mixed)]) * FACTOR
    return mixed ^ (mixed >> np.uint64(31))


class Index:
    """Winnowed fingerprints of the templates, and their words."""

    def __init__(self, texts: dict[str, str]):
        self.words = {name: text.encode().translate(FOLD).split() for name, text in texts.items()}
        self.bags = {name: Counter(words) for name, words in self.words.items()}
        self.hits: dict[str, int] = {}
        self.places: dict[int, list[tuple[str, int]]] = {}
        for name, words in self.words.items():
            grams = gram_codes(word_codes(b" ".join(words))[2])
            windows = range(max(1, len(grams) - WINNOW + 1)) if len(grams) else ()
            chosen = sorted({at + int(np.argmin(grams[at:at + WINNOW])) for at in windows})
            self.hits[name] = len(chosen) // 10 if len(words) > LONG else 1
            for at in chosen:
                self.places.setdefault(int(grams[at]), []).append((name, at))
        self.codes = np.array(sorted(self.places), np.uint64)

    def scan(self, text: bytes, least: float) -> list[dict]:
        data = text.translate(FOLD)
        start, stop, codes = word_codes(data)
        grams = gram_codes(codes)
        if not len(grams) or not len(self.codes):
            return []
        near = np.minimum(np.searchsorted(self.codes, grams), len(self.codes) - 1)
        groups: dict[str, list[int]] = {}
        for at in np.flatnonzero(self.codes[near] == grams).tolist():
            for name, place in self.places[int(grams[at])]:
                groups.setdefault(name, []).append(at - place)
        found = []
        for name, diagonals in groups.items():
            words, last = self.words[name], None
            band = max(BAND, len(words) // 10) if len(words) > LONG else BAND
            diagonals = np.sort(diagonals)
            for diagonal in diagonals.tolist():
                if last is not None and diagonal - last <= band:
                    continue  # the same occurrence
                if np.searchsorted(diagonals, diagonal + band, "right") - np.searchsorted(diagonals, diagonal) < self.hits[name]:
                    continue
                last, first = diagonal, max(0, diagonal - band)
                end = min(len(start), diagonal + len(words) + 2 * band if band > BAND else diagonal + len(words) + BAND)
                part = [data[a:b] for a, b in zip(start[first:end].tolist(), stop[first:end].tolist())]
                if (self.bags[name] & Counter(part)).total() < least * len(words):
                    continue  # too few common words in any order
                pairs = runs(words, part) if len(words) > LONG else align(words, part, diagonal - first)
                if pairs and len(pairs) >= least * len(words):
                    span = pairs[-1][1] + 1 - pairs[0][1]
                    found.append({"license": name.split("#")[0], "coverage": len(pairs) / len(words),
                                  "start": first + pairs[0][1], "stop": first + pairs[-1][1] + 1,
                                  "fit": 3 * len(pairs) - span - len(words)})
        return _best(found)


def runs(template: list[bytes], words: list[bytes]) -> list[tuple[int, int]]:
    """Places of equal words in common runs, longest first, of at least ``RUN`` words."""
    blocks = SequenceMatcher(None, template, words, autojunk=False).get_matching_blocks()
    return [(a + at, b + at) for a, b, size in blocks if size >= RUN for at in range(size)]


def align(template: list[bytes], words: list[bytes], shift: int) -> list[tuple[int, int]]:
    """Longest common subsequence within ``BAND`` of the diagonal ``shift``: pairs of equal words' places."""
    width = 2 * BAND + 1
    table = np.zeros((len(template) + 1, width + 2), np.int32)
    for row in range(len(template) - 1, -1, -1):
        for offset in range(width - 1, -1, -1):
            at = row + shift - BAND + offset
            skip = max(table[row + 1, offset], table[row, offset + 2])
            same = 0 <= at < len(words) and words[at] == template[row]
            table[row, offset + 1] = max(skip, table[row + 1, offset + 1] + 1) if same else skip
    pairs, row, offset = [], 0, 0
    while row < len(template) and offset < width:
        at = row + shift - BAND + offset
        if 0 <= at < len(words) and words[at] == template[row] and table[row, offset + 1] == table[row + 1, offset + 1] + 1:
            pairs.append((row, at))
            row += 1
        elif table[row, offset + 2] >= table[row + 1, offset]:
            offset += 1
        else:
            row, offset = row + 1, offset - 1
            if offset < 0:
                offset = 0
    return pairs


def _best(found: list[dict]) -> list[dict]:
    """Of overlapping matches the one with most matched less unmatched words, then the fullest, then the first name."""
    kept: list[dict] = []
    for match in sorted(found, key=lambda m: (-m["fit"], -m["coverage"], m["license"], m["start"])):
        if all(match["stop"] <= other["start"] or match["start"] >= other["stop"] for other in kept):
            kept.append(match)
    return [{name: match[name] for name in ("license", "coverage", "start", "stop")} for match in sorted(kept, key=lambda m: m["start"])]


def find_licenses(docs: DataFrame, texts: dict[str, str], key: str = "doc_id", text: str = "text",
                  least: float = 0.8) -> DataFrame:
    """License texts in whole documents: key, license, coverage, and its words' start and stop.

    A match covers at least ``least`` of its template. Templates shorter than five words are never found. NULL
    and empty texts hold none; repeated rows repeat their matches. The templates' index is broadcast; it is limited to
    16 MB of template text.
    """
    if sum(map(len, texts.values())) > 16_000_000:
        raise ValueError("license templates exceed 16 MB of text; scan with parts of them")
    shared = docs.sparkSession.sparkContext.broadcast(Index(texts))
    kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("stop", pa.int32())]))

    def scan(values: pa.Array) -> pa.Array:
        return pa.array([shared.value.scan(value.as_py() or b"", least) for value in values], kind)

    scan.__annotations__ = {"values": pa.Array, "return": pa.Array}
    found = docs.select(F.col(key).alias("key"), F.arrow_udf(scan, FOUND)(F.col(text).cast("binary")).alias("found"))
    return found.select(F.col("key").alias(key), F.explode("found").alias("match")).select(key, "match.*")
