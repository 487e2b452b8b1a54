"""Token shards: documents as token ids, Re-Pair compressed, readable document by document.

Re-Pair replaces frequent pairs of neighbouring ids by new symbols, again and again until no pair is frequent,
so that a shard becomes a shorter sequence of symbols and a list of rules. A round replaces many pairs at once;
where two of them overlap, the more frequent one wins. Later rounds look only at places beside a change. Texts
repeat their words, so pairs inside words are replaced first, in each distinct word once, counted as often as the
word occurs; then all other pairs of the sequence. No pair crosses the end of a document, so a document is a range of symbols and can be expanded alone; the rules' expansion
lengths tell where in that range any single token lies.

A table of shards is a folder of Parquet files in which each row is one shard of bounded size:

====================  =====================================================================
part, shard           place in the corpus: shards in this order hold ascending documents
before                tokens of the shards before it in its part
doc_ids               the documents' keys
n_tokens              tokens per document, the end id included
first_symbol          per document, where its symbols start; one more entry for the end
alphabet              the token ids that occur, unsigned 32-bit little-endian
base                  the smallest symbol that is a rule; smaller ones are places in the alphabet
rules                 left and right symbol of each rule, unsigned 32-bit little-endian
lengths               tokens that each rule expands to, unsigned 32-bit little-endian
symbols               the sequence, unsigned little-endian, of ``width`` bytes each
====================  =====================================================================
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.encoding import Encoder, chunks, encoder

#: Tokens after which a shard is closed; a longer document is a shard of its own.
SHARD_TOKENS = 2_000_000
#: A pair is frequent from this count on; a rule costs about as much as it saves on so many.
LEAST_COUNT = 8
#: Rows whose texts are copied out of an Arrow batch at a time.
SLICE_ROWS = 2048
SLOT_BITS = 20
BLOCK = 1 << 16
FACTOR = 0x9E3779B97F4A7C15
SHARD = ("part int, shard int, before bigint, doc_ids array<bigint>, n_tokens array<bigint>, first_symbol array<bigint>, "
         "alphabet binary, base bigint, rules binary, lengths binary, width int, symbols binary")


def _winners(touch: np.ndarray, strength: np.ndarray) -> np.ndarray:
    """Which pairs to replace: those stronger than the pairs they overlap, and every other one of equal neighbours.

    ``touch`` tells which pairs overlap the next one.
    """
    won = strength > 0
    left, right = strength[:-1], strength[1:]
    won[1:] &= ~(touch & (left > right))
    won[:-1] &= ~(touch & (right > left))
    follows = np.flatnonzero(touch & (left == right) & (left > 0)) + 1
    if len(follows):
        rank = np.arange(len(follows))
        run = np.maximum.accumulate(np.where(np.diff(follows, prepend=-1) > 1, rank, 0))
        won[follows[(rank - run) % 2 == 0]] = False
    return won


def _replace_pairs(symbols: np.ndarray, starts: np.ndarray, size: np.ndarray,
                   times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Replace frequent pairs of ``symbols`` by new ones until no pair is frequent.

    No pair crosses one of ``starts``. ``size`` holds the tokens of each symbol so far, and ``times`` how often
    each place counts. Returns the new rules, all symbols' sizes, the symbols and their starts.
    """
    symbols, rules = symbols.astype(np.uint32), [np.zeros((0, 2), np.uint32)]
    ends = np.zeros(len(symbols), bool)
    ends[starts[starts > 0] - 1] = ends[-1:] = True
    # A replaced pair leaves a gap behind it, so each place knows those of its neighbours.
    behind, ahead = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
    kept, places, turn = np.ones(len(symbols), bool), np.flatnonzero(~ends), 1

    def total(slots: np.ndarray, at: np.ndarray, slots_n: int) -> np.ndarray:
        weights = None if times is None else times[at]
        return np.bincount(slots, weights, slots_n).astype(np.int64, copy=False)

    while len(places):
        # Pairs are counted by slot. A slot that several pairs share counts for the one seen last; the next
        # round deals them out differently.
        bits = min(SLOT_BITS, max(10, len(places).bit_length()))
        factor = np.uint64(pow(FACTOR, turn, 1 << 64))
        pairs, slots = np.empty(len(places), np.uint64), np.empty(len(places), np.int64)
        for start in range(0, len(places), BLOCK):  # what lies between stays in the processor's cache
            at, block = places[start:start + BLOCK], slice(start, start + BLOCK)
            pairs[block] = symbols[at].astype(np.uint64) << np.uint64(32) | symbols[behind[at]]
            slots[block] = (pairs[block] * factor) >> np.uint64(64 - bits)
        frequent = total(slots, places, 1 << bits) >= LEAST_COUNT
        often = np.flatnonzero(frequent[slots])
        if not len(often):
            break
        # Only the frequent slots are numbered from here on, so that their tables stay small.
        number = np.cumsum(frequent, dtype=np.int32)
        places, pairs, slots, slots_n = places[often], pairs[often], number[slots[often]] - 1, int(number[-1])
        holder = np.zeros(slots_n, np.uint64)
        holder[slots] = pairs
        own = pairs == holder[slots]
        count = total(slots[own], places[own], slots_n)
        strength = np.where(count >= LEAST_COUNT, count << SLOT_BITS | np.arange(slots_n), 0)[slots] * own
        if not strength.any():
            kinds, kind = np.unique(pairs, return_inverse=True)
            counts = total(kind, places, len(kinds))
            if counts.max() < LEAST_COUNT:
                break
            strength = (kind == counts.argmax()).astype(np.int64)
            holder[slots[strength > 0]] = kinds[counts.argmax()]
        won = _winners(behind[places[:-1]] == places[1:], strength)
        # The strongest pair keeps at least half of its places, as it only overlaps itself.
        wins = total(slots[won], places[won], slots_n)
        won &= wins[slots] >= LEAST_COUNT // 2
        used = np.flatnonzero(wins >= LEAST_COUNT // 2)
        made = np.stack((holder[used] >> np.uint64(32), holder[used] & np.uint64(0xFFFFFFFF)), 1).astype(np.uint32)
        number = np.zeros(slots_n, np.uint32)
        number[used] = np.arange(len(size), len(size) + len(used))
        at = places[won]
        gone = behind[at]
        symbols[at], ends[at], kept[gone], behind[at] = number[slots[won]], ends[gone], False, behind[gone]
        follows = behind[at] < len(symbols)
        ahead[behind[at[follows]]] = at[follows]
        rules.append(made)
        size = np.concatenate((size, size[made[:, 0]] + size[made[:, 1]]))
        # Only a pair with a new symbol, or one that was frequent and lost, can be frequent now.
        again = np.zeros(len(symbols), bool)
        again[places] = again[at] = again[ahead[at[at > 0]]] = True
        places = np.flatnonzero(again)
        places, turn = places[kept[places] & ~ends[places]], turn + 1
    symbols, ends = symbols[kept], ends[kept]
    first = np.concatenate(([0], np.flatnonzero(ends)[:-1] + 1)) if len(symbols) else starts
    return np.concatenate(rules), size, symbols, first


def _joined(values: np.ndarray, sizes: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """Runs of 32-bit ``values``, which lie there one after the other with these ``sizes``, as picked by number."""
    ends = pa.py_buffer(np.append(0, np.cumsum(sizes)) * 4)
    runs = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, ends, pa.py_buffer(values)])
    return np.frombuffer(runs.take(pa.array(picks)).buffers()[2] or b"", np.uint32)


def compress(tokens: np.ndarray, starts: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair one shard until no pair is frequent. ``starts`` are the documents' first tokens.

    Returns the base symbol, rules (pairs), their expansion lengths, the symbols and the documents'
    first symbols.
    """
    base = int(tokens.max()) + 1 if len(tokens) else 1
    rules, size, symbols, first = _replace_pairs(tokens, starts, np.ones(base, np.uint32))
    return base, rules, size[base:], symbols, first


def compress_words(tokens: np.ndarray, sizes: np.ndarray, words: np.ndarray,
                   starts: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """As ``compress``, for a shard that is a sequence of ``words``; ``starts`` are the documents' first words.

    ``tokens`` are those of each distinct word, one word after the other, and ``sizes`` their numbers, at least 1.
    """
    base, times = int(tokens.max()) + 1, np.repeat(np.bincount(words, minlength=len(sizes)), sizes)
    inner, size, symbols, first = _replace_pairs(tokens, np.cumsum(sizes) - sizes, np.ones(base, np.uint32), times)
    widths = np.diff(first, append=len(symbols))
    starts = np.append(0, np.cumsum(widths[words]))[starts]
    outer, size, symbols, first = _replace_pairs(_joined(symbols, widths, words), starts, size)
    return base, np.concatenate((inner, outer)), size[base:], symbols, first


def expand(symbols: np.ndarray, base: int, rules: np.ndarray) -> np.ndarray:
    """Token ids of a range of symbols."""
    while True:
        nested = symbols >= base
        if not nested.any():
            return symbols.astype(np.uint32)
        place = np.cumsum(nested + 1) - nested - 1
        wider = np.zeros(len(symbols) + int(nested.sum()), np.uint32)
        wider[place] = symbols
        pairs = rules[symbols[nested] - base]
        wider[place[nested]], wider[place[nested] + 1] = pairs[:, 0], pairs[:, 1]
        symbols = wider


def expand_all(symbols: np.ndarray, base: int, rules: np.ndarray, lengths: np.ndarray,
               alphabet: np.ndarray | None = None) -> np.ndarray:
    """As ``expand``, for a whole shard: every rule is expanded once and copied to its places.

    With an ``alphabet``, the tokens are places in it and its ids are returned.
    """
    known = np.concatenate((np.arange(base, dtype=np.uint32), expand(np.arange(base, base + len(rules)), base, rules)))
    known = known if alphabet is None else alphabet[known]
    return _joined(known, np.concatenate((np.ones(base, np.int64), lengths)), symbols)


def token_at(index: int, symbols: np.ndarray, base: int, rules: np.ndarray, lengths: np.ndarray) -> int:
    """One token of a document's symbols, found by expansion lengths without expanding the rest."""
    sizes = np.ones(len(symbols), np.int64)
    sizes[symbols >= base] = lengths[symbols[symbols >= base] - base]
    row = int(np.searchsorted(np.cumsum(sizes), index, "right"))
    index -= int(sizes[:row].sum())
    symbol = int(symbols[row])
    while symbol >= base:
        left, right = map(int, rules[symbol - base])
        size = int(lengths[left - base]) if left >= base else 1
        symbol, index = (left, index) if index < size else (right, index - size)
    return symbol


def _shard(part: int, number: int, before: int, keys: list, words: list[np.ndarray], coder: Encoder, end_id: int) -> dict:
    """One shard of documents as words: 0 is the end id, others are the encoder's rows counted from 1."""
    sequence = np.concatenate(words)
    kinds = np.flatnonzero(np.bincount(sequence))
    sizes, ids = np.append(1, coder.size[kinds[1:] - 1]), np.append(np.uint32(end_id), coder.ids(kinds[1:] - 1))
    place = np.full(int(kinds[-1]) + 1, -1)
    place[kinds[sizes > 0]] = np.arange(np.count_nonzero(sizes))
    sequence, sizes = place[sequence], sizes[sizes > 0]
    sequence = sequence[sequence >= 0]
    ends = np.flatnonzero(sequence == 0)
    counts = np.diff(np.cumsum(sizes[sequence])[ends], prepend=0)
    # Numbering only the ids that occur leaves more of the short symbols to the rules.
    alphabet = np.flatnonzero(np.bincount(ids))
    letter = np.zeros(int(alphabet[-1]) + 1, np.uint32)
    letter[alphabet] = np.arange(len(alphabet))
    base, rules, lengths, symbols, starts = compress_words(letter[ids], sizes, sequence, np.append(0, ends[:-1] + 1))
    width = 2 if base + len(rules) <= 1 << 16 else 4
    return {"part": part, "shard": number, "before": before, "doc_ids": keys, "n_tokens": counts.tolist(),
            "first_symbol": [*starts.tolist(), len(symbols)], "alphabet": alphabet.astype("<u4").tobytes(), "base": base,
            "rules": rules.astype("<u4").tobytes(), "lengths": lengths.astype("<u4").tobytes(),
            "width": width, "symbols": symbols.astype(f"<u{width}").tobytes()}


def write_shards(docs: DataFrame, tokenizer_json: str, path: str, key: str = "doc_id",
                 text: str = "text", end_id: int = 0) -> None:
    """Encode whole texts, append ``end_id`` to each and write them to ``path`` in ascending key order.

    NULL and empty texts have the end id alone. NULL keys come first; rows with equal keys are in
    the order of their texts' hashes, which also deals a frequent key over many tasks. Spark's
    writer commits the files, so a repeated task leaves no half-written shard. Other columns are left out.
    """
    ordered = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("binary").alias("text"))
    ordered = ordered.repartitionByRange("key", F.xxhash64("text")).sortWithinPartitions("key", F.xxhash64("text"))
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    schema = pa.schema([
        ("part", pa.int32()), ("shard", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
        ("n_tokens", pa.list_(pa.int64())), ("first_symbol", pa.list_(pa.int64())), ("alphabet", pa.binary()), ("base", pa.int64()),
        ("rules", pa.binary()), ("lengths", pa.binary()), ("width", pa.int32()), ("symbols", pa.binary())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part = encoder(shared.value), TaskContext.get().partitionId()
        coder.trim()
        keys, words, held, number, before = [], [], 0, 0, 0
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(at, SLICE_ROWS)
                names = iter(rows.column(0).to_pylist())
                for texts in chunks([value or b"" for value in rows.column(1).to_pylist()]):
                    found, stops = coder.pieces(texts)
                    stops = np.append(0, stops)
                    ends = np.append(0, np.cumsum(coder.size[found]))[stops] + np.arange(len(stops))
                    done = 0
                    while done < len(texts):
                        fit = int(np.searchsorted(ends, ends[done] + SHARD_TOKENS - held, "right")) - 1
                        fit = max(fit, done + (not held))
                        words.append(np.insert(found[stops[done]:stops[fit]] + 1, stops[done + 1:fit + 1] - stops[done], 0))
                        keys += islice(names, fit - done)
                        held, done = held + int(ends[fit] - ends[done]), fit
                        if done < len(texts):
                            yield pa.RecordBatch.from_pylist([_shard(part, number, before, keys, words, coder, end_id)], schema)
                            keys, words, held, number, before = [], [], 0, number + 1, before + held
                            if coder.trim():
                                found = coder.pieces(texts)[0]
        if keys:
            yield pa.RecordBatch.from_pylist([_shard(part, number, before, keys, words, coder, end_id)], schema)

    ordered.mapInArrow(encode, SHARD).write.parquet(path)


def read_shards(spark: SparkSession, path: str, columns: dict | None = None) -> DataFrame:
    """Documents of a shard table: doc_id, start, n_tokens and the ids, or what ``columns`` makes of them.

    ``start`` counts the tokens of all documents before. ``columns`` maps a column name to a Spark
    type, an Arrow type and a function of a document's ids; by default ``ids`` is the list of tokens.
    """
    columns = columns or {"ids": ("array<bigint>", pa.list_(pa.int64()), lambda ids: ids.tolist())}
    shards = spark.read.schema(SHARD).parquet(path)
    # One row per part, which is one task of the write: few enough to send to every task, so no shard is moved.
    parts = shards.select("part", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("size")).groupBy(
        "part").agg(F.sum("size").alias("size"))
    parts = parts.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("start"))
    placed = shards.join(F.broadcast(parts), "part")
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                        *((name, kind[1]) for name, kind in columns.items())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                symbols = np.frombuffer(shard["symbols"], f"<u{shard['width']}").astype(np.uint32)
                rules = np.frombuffer(shard["rules"], "<u4").reshape(-1, 2)
                counts = np.array(shard["n_tokens"], np.int64)
                alphabet, lengths = np.frombuffer(shard["alphabet"], "<u4"), np.frombuffer(shard["lengths"], "<u4")
                ids = expand_all(symbols, shard["base"], rules, lengths, alphabet)
                ends = np.cumsum(counts)
                made = [[kind[2](ids[a:b]) for a, b in zip(ends - counts, ends)] for kind in columns.values()]
                arrays = [shard["doc_ids"], ends - counts + shard["start"] + shard["before"], counts, *made]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, field.type) for values, field in zip(arrays, schema)], schema=schema)

    kinds = ", ".join(f"{name} {kind[0]}" for name, kind in columns.items())
    return placed.mapInArrow(decode, f"doc_id bigint, start bigint, n_tokens bigint, {kinds}")
