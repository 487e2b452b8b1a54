"""Fast token ids from a byte-level BPE tokenizer file, equal to encoding every text whole.

The tokenizers library spends most of its time cutting a text into words and tracking offsets.
Texts repeat their words, so ``Encoder`` cuts a text at places where the byte-level split pattern
always ends a match, and asks the library only for pieces that are not in its bounded cache.
Where a cut is not certain (non-Latin letters, runs of white space, an apostrophe) the piece stays
longer; a text that holds an added token stays whole.
"""

from __future__ import annotations

import codecs
import json
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa

OTHER, LETTER, DIGIT, MARK, SPACE = range(5)
#: Pieces kept per worker process; about 150 bytes each. A full cache drops those that came once.
CACHE_PIECES = 600_000
CHUNK_BYTES = 2_000_000
#: Pieces that the library gets at once; its tables of more would leave the processor's cache.
BATCH_PIECES = 128


def _byte_classes() -> bytes:
    classes = bytearray(256)
    for code in range(128):
        char = chr(code)
        if char.isalpha():
            classes[code] = LETTER
        elif char.isdigit():
            classes[code] = DIGIT
        elif char in " \t\n\r\v\f":
            classes[code] = SPACE
        elif 32 < code < 127:
            classes[code] = MARK
    return bytes(classes)


def _byte_alphabet() -> str:
    """The byte-level alphabet: printable Latin-1 stands for itself, other bytes for 256, 257, ...

    The line break becomes a space, which parts the pieces while they are translated together.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return "".join(chr(code if code in printable else next(rest)) for code in range(256)).replace(chr(266), " ")


CLASSES, ALPHABET = _byte_classes(), _byte_alphabet()


def _kinds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a UTF-8 text and the class of each; both bytes of a Latin-1 letter are letters."""
    data, kind = np.frombuffer(text, np.uint8), np.frombuffer(bytearray(text).translate(CLASSES), np.uint8)
    lead = np.flatnonzero(data[:-1] == 0xC3)
    latin = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
    kind[latin] = kind[latin + 1] = LETTER
    return data, kind


def _unsplit(text: bytes, starts: np.ndarray) -> np.ndarray:
    """Which pieces the split pattern leaves whole, so that the BPE model can take them directly.

    These are letters, digits or marks without an apostrophe, after one space at most. ``text`` holds
    the pieces from ``starts`` on, each with a line break behind it.
    """
    data, kind = _kinds(text)
    kind[data == 0x27] = OTHER
    body = starts + (data[starts] == 0x20)
    inside = np.ones(len(data), bool)
    inside[body] = inside[starts] = False
    inside[starts[1:] - 1] = inside[-1] = False
    wrong = inside & (kind != np.concatenate((kind[:1], kind[:-1])))
    wrong[body] = (kind[body] == OTHER) | (kind[body] == SPACE)
    return ~np.logical_or.reduceat(wrong, starts)


def cuts(text: bytes, ends: np.ndarray) -> np.ndarray:
    """Positions in a UTF-8 ``text`` where a new piece starts: 0, the texts' ``ends`` and all cuts."""
    data, kind = _kinds(text)
    before, here = kind[:-1], kind[1:]
    start = (before != here) & (before != OTHER) & (here != OTHER)
    # White space belongs to what follows it, except for a single line break between two words.
    after_space = start & (before == SPACE)
    start &= before != SPACE
    start &= data[:-1] != 0x27
    lone = np.flatnonzero(after_space & (data[:-1] == 0x0A))
    lone = lone[lone > 0]
    start[lone[(kind[lone - 1] != SPACE) & (kind[lone - 1] != OTHER)]] = True
    start[ends[(ends > 0) & (ends < len(data))] - 1] = True
    return np.concatenate(([0], np.flatnonzero(start) + 1))


def _extended(held: np.ndarray, used: int, more: np.ndarray) -> np.ndarray:
    """``held`` with ``more`` behind its first ``used`` values; it is copied only when it must grow, to twice its size."""
    if used + len(more) > len(held):
        held = np.concatenate((held[:used], np.zeros(used + 2 * len(more), held.dtype)))
    held[used:used + len(more)] = more
    return held


class Encoder:
    """Encodes UTF-8 texts with one tokenizer file; keeps a bounded cache of pieces."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer, pre_tokenizers

        spec = json.loads(tokenizer_json)
        pre = spec.get("pre_tokenizer") or {}
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.added = [token["content"].encode() for token in spec.get("added_tokens", [])]
        self.by_piece = (pre.get("type") == "ByteLevel" and pre.get("use_regex", True)
                         and not pre.get("add_prefix_space") and not spec.get("normalizer"))
        if self.by_piece:
            # The same vocabulary over pieces that are already cut and in the byte alphabet.
            self.plain = Tokenizer.from_str(tokenizer_json)
            self.plain.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
            vocabulary = self.tokenizer.get_vocab()
            self.width = np.zeros(max(vocabulary.values()) + 1, np.int64)
            for token, index in vocabulary.items():
                self.width[index] = len(token)
            self.reset()

    def reset(self) -> None:
        self.known: dict[bytes, int] = {}
        self.first, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool, self.filled, self.uses = np.zeros(0, np.uint32), 0, np.zeros(0, np.int64)

    def trim(self) -> bool:
        """Make room in a full cache; rows found before then mean nothing any more.

        Pieces that came in several chunks stay, the most frequent ones if they are more than half of the cache.
        """
        if len(self.known) <= CACHE_PIECES:
            return False
        rows = np.flatnonzero(self.uses[:len(self.known)] > 1)
        if len(rows) > CACHE_PIECES // 2:
            rows = rows[np.argsort(-self.uses[rows], kind="stable")[:CACHE_PIECES // 2]]
        names, pool = list(self.known), self.ids(rows)
        self.known = {names[row]: place for place, row in enumerate(rows.tolist())}
        self.size, self.uses, self.pool, self.filled = self.size[rows], np.ones(len(rows), np.int64), pool, len(pool)
        self.first = np.cumsum(self.size) - self.size
        return True

    def whole(self, text: bytes) -> np.ndarray:
        found = self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False)
        return np.array(found.ids, np.uint32)

    def learn(self, pieces: list[bytes]) -> np.ndarray:
        """Encode unseen ``pieces`` and add them to the cache; returns their rows."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        joined = b"\n".join([*pieces, b""])
        simple = np.zeros(len(pieces), bool)
        if self.by_piece:
            simple = _unsplit(joined, np.cumsum(lengths + 1) - lengths - 1)
            if any(token in joined for token in self.added):
                simple &= [not any(token in piece for token in self.added) for piece in pieces]
        if not simple.all():
            joined = b"\n".join([piece for piece, alone in zip(pieces, simple.tolist()) if alone])
        sizes, ids = np.zeros(len(pieces), np.int64), np.zeros(0, np.uint32)
        if simple.any():
            mapped = codecs.charmap_decode(joined, "strict", ALPHABET)[0]
            bounds = [0, *np.cumsum(lengths[simple] + 1)[BATCH_PIECES - 1:-1:BATCH_PIECES].tolist(), len(mapped)]
            ids = np.concatenate([np.array(self.plain.encode_batch_fast([mapped[a:b]], add_special_tokens=False)[0].ids, np.uint32)
                                  for a, b in zip(bounds, bounds[1:])])
            # A piece ends where its letters end: token widths and piece lengths add up alike.
            ends = np.searchsorted(np.cumsum(self.width[ids]), np.cumsum(lengths[simple])) + 1
            sizes[simple] = np.diff(ends, prepend=0)
        odd = np.flatnonzero(~simple)
        parts = [self.whole(pieces[at]) for at in odd]
        sizes[odd] = [len(part) for part in parts]
        order = np.concatenate((np.flatnonzero(simple), odd))
        first = np.zeros(len(pieces), np.int64)
        first[order] = self.filled + np.cumsum(sizes[order]) - sizes[order]
        used, ids = len(self.known), np.concatenate((ids, *parts))
        self.first, self.size = _extended(self.first, used, first), _extended(self.size, used, sizes)
        self.uses = _extended(self.uses, used, np.zeros(len(pieces), np.int64))
        self.pool, self.filled = _extended(self.pool, self.filled, ids), self.filled + len(ids)
        rows = np.arange(used, used + len(pieces))
        self.known.update(zip(pieces, rows.tolist()))
        return rows

    def ids(self, rows: np.ndarray) -> np.ndarray:
        """Token ids of the pieces in these cache rows, one after the other."""
        sizes = self.size[rows]
        ends = np.cumsum(sizes)
        return self.pool[np.repeat(self.first[rows] - ends + sizes, sizes) + np.arange(sizes.sum())]

    def pieces(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The cache rows of all pieces of ``texts``, and where each text's pieces end."""
        data = b"".join(texts)
        ends = np.cumsum([len(text) for text in texts], dtype=np.int64)
        if not data:
            return np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
        if self.by_piece:
            bounds = np.append(cuts(data, ends), len(data))
            if any(token in data for token in self.added):
                for text, end in zip(texts, ends.tolist()):
                    if any(token in text for token in self.added):
                        bounds = bounds[(bounds <= end - len(text)) | (bounds >= end)]
        else:
            bounds = np.unique(np.append(ends, 0))
        found = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [
            None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]).dictionary_encode()
        names = found.dictionary.to_numpy(zero_copy_only=False)
        rows = np.fromiter(map(self.known.get, names.tolist(), repeat(-1)), np.int64, len(names))
        unseen = np.flatnonzero(rows < 0)
        if len(unseen):
            rows[unseen] = self.learn(names[unseen].tolist())
        self.uses[rows] += 1
        return rows[found.indices.to_numpy()], np.searchsorted(bounds, ends)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Token ids of each text, without special tokens added."""
        out: list[np.ndarray] = []
        for chunk in chunks(texts):
            self.trim()
            rows, stops = self.pieces(chunk)
            ends = np.concatenate(([0], np.cumsum(self.size[rows])))[stops]
            out += np.split(self.ids(rows), ends)[:-1]
        return out


def chunks(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Runs of texts that are best encoded together: about ``CHUNK_BYTES`` each, or one longer text."""
    start = held = 0
    for at, text in enumerate(texts):
        if held and held + len(text) > CHUNK_BYTES:
            yield texts[start:at]
            start, held = at, 0
        held += len(text)
    if start < len(texts):
        yield texts[start:]


_ENCODERS: dict[int, Encoder] = {}


def encoder(tokenizer_json: str) -> Encoder:
    """The worker process's encoder of this tokenizer file, kept between batches and tasks."""
    key = hash(tokenizer_json)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(tokenizer_json)
    return _ENCODERS[key]
