"""Repair of conversations: the cheapest edits that give each one a proper order of speakers.

A proper conversation has an optional system turn, then user and assistant in turn, or nothing at all. Turns may
be kept (K), given the role that is due (R), deleted (D), and empty turns inserted (I). Blank and repeated turns
must go, and keeping a truncated one has a price. Of equally cheap repairs the one whose letters come first wins.

Iterative-deepening A* finds it: depth-first in the order of the letters, under a cost bound that rises to
the next possible cost, until a path ends properly. States that failed are remembered with what they cost at least.

A conversation of any length is searched in pieces of ``PIECE`` turns, spread over the cluster, for each role that
may stand before and at the end of a piece. The pieces' results are then joined along the conversation.
"""

from __future__ import annotations

from functools import lru_cache
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tables import stored

PIECE = 64
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
#: The role an edit gives after each role; the empty role stands for the start.
DUE = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}
ENDS = ("", "a")
WHITE = r"\x20\x09-\x0D"
CROSSINGS = "array<struct<before string, after string, cost long, edits string>>"
REPAIR = ("struct<gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "edits array<struct<row long, step int, edit string, role string>>>")


@lru_cache(200_000)
def cheapest(roles: str, faults: str, before: str, goals: tuple[str, ...], last: bool) -> tuple[int, str] | None:
    """Cost and letters of the cheapest repair of some turns after role ``before``, ending in one of ``goals``.

    ``roles`` has a turn's initial (``-`` for other roles), ``faults`` b for blank, d for repeated, t for truncated
    ones. Turns are inserted before another one, or at the end if ``last``. None if no repair ends so.
    """
    count = len(roles)
    if not last and (goals == ("",) and before or goals == ("s",) and before != "s" and (
            before or ("s", True) not in {(role, fault in ".t") for role, fault in zip(roles, faults)})):
        return None
    # What the turns from each place on cost at least.
    least = [0] * (count + 1)
    for at in range(count - 1, -1, -1):
        kept = (TRUNCATED if faults[at] == "t" else 0) + (REROLE if roles[at] == "-" else 0)
        least[at] = least[at + 1] + (DELETE if faults[at] in "bd" else min(kept, DELETE))
    failed: dict[tuple[int, str], float] = {}

    def search(at: int, role: str, left: float) -> str | float:
        """The letters of a repair of the rest within ``left``, or what one costs at least."""
        bound = failed.get((at, role), least[at])
        if bound > left:
            return bound
        if at == count and (role in goals or not last):
            return "" if role in goals else inf
        due, moves = DUE[role], []
        if at < count:
            moves.append(("D", DELETE, at + 1, role))
        moves.append(("I", INSERT, at, due))
        if at < count and faults[at] not in "bd":
            price = TRUNCATED if faults[at] == "t" else 0
            if roles[at] == due or roles[at] == "s" and not role:
                moves.append(("K", price, at + 1, roles[at]))
            moves.append(("R", price + REROLE, at + 1, due))
        bound = inf
        for letter, cost, place, after in moves:
            found = search(place, after, left - cost)
            if isinstance(found, str):
                return letter + found
            bound = min(bound, cost + found)
        failed[at, role] = bound
        return bound

    left: str | float = least[0]
    while not isinstance(found := search(0, before, left), str):
        left = found
    return int(left), found


def _crossings(roles: pa.Array, faults: pa.Array, first: pa.Array, last: pa.Array) -> pa.Array:
    """The cheapest repairs of a piece, for each role before it and at its end."""
    rows = []
    for own, wrong, starts, ends in zip(*(column.to_pylist() for column in (roles, faults, first, last))):
        found = [(before, goals[0], cheapest(own, wrong, before, goals, ends)) for before in ([""] if starts else DUE)
                 for goals in ([ENDS] if ends else [(after,) for after in DUE])]
        rows.append([{"before": before, "after": after, "cost": best[0], "edits": best[1]}
                     for before, after, best in found if best])
    return pa.array(rows, pa.list_(pa.struct([("before", pa.string()), ("after", pa.string()), ("cost", pa.int64()),
                                              ("edits", pa.string())])))


def _joined(pieces: list[dict]) -> tuple[int, list[str]]:
    """Cost and letters, piece by piece, of the cheapest repair through all pieces."""
    # Per role: cost so far, rank among the letters so far, and the way back.
    ways: dict[str, tuple[int, int, tuple | None]] = {"": (0, 0, None)}
    for piece in pieces:
        best: dict[str, tuple[int, tuple[int, str], tuple]] = {}
        for way in piece["crossings"]:
            if way["before"] in ways:
                cost, rank, back = ways[way["before"]]
                found = cost + way["cost"], (rank, way["edits"]), (way["edits"], back)
                if way["after"] not in best or found[:2] < best[way["after"]][:2]:
                    best[way["after"]] = found
        ranks = {letters: rank for rank, letters in enumerate(sorted({found[1] for found in best.values()}))}
        ways = {role: (cost, ranks[letters], back) for role, (cost, letters, back) in best.items()}
    (cost, _, back), = ways.values()
    letters = []
    while back:
        letters.append(back[0])
        back = back[1]
    return cost, letters[::-1]


def _repair(pieces: list[dict]) -> dict:
    cost, letters = _joined(pieces)
    roles, faults = ("".join(piece[name] for piece in pieces) for name in ("roles", "faults"))
    edits, role = [], ""
    for piece, part in zip(pieces, letters):
        at = 0
        for step, letter in enumerate(part):
            given = None
            if letter in "IR":
                given, role = NAMES[DUE[role]], DUE[role]
            elif letter == "K":
                role = piece["roles"][at]
            edits.append({"row": piece["first"] + at, "step": step, "edit": letter, "role": given})
            at += letter != "I"
    spans = [piece for piece in pieces if piece["turns"]]
    shared = sum(a["high"] == b["low"] for a, b in zip(spans, spans[1:]))
    gaps = spans[-1]["high"] - spans[0]["low"] + 1 - sum(piece["turns"] for piece in spans) + shared if spans else 0
    return {"gaps": gaps, "blank": faults.count("b"), "duplicate": faults.count("d"), "truncated": faults.count("t"),
            "illegal": sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:]))),
            "cost": cost, "edits": edits}


def _repairs(conversations: pa.Array) -> pa.Array:
    edit = pa.struct([("row", pa.int64()), ("step", pa.int32()), ("edit", pa.string()), ("role", pa.string())])
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return pa.array([_repair(pieces.as_py()) for pieces in conversations],
                    pa.struct([*((name, pa.int64()) for name in counts), ("edits", pa.list_(edit))]))


def repair(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
           piece: int = PIECE) -> tuple[DataFrame, DataFrame]:
    """Repairs all conversations; returns what was found in each one, and all edits.

    The first table has a row per ``conversation``: missing turn numbers (``gaps``), ``blank``, ``duplicate`` and
    ``truncated`` turns, neighbours out of order (``illegal``), the repair's ``cost`` and its letters (``audit``).
    The second has a row per edit in order of ``row`` and ``step``: its letter, and the ``role`` and ``text`` of the
    turn as repaired, or as it was if deleted.

    Turns are ordered by number, NULLs first, then by role and a hash of the text. A NULL text is blank, and a role
    that does not begin with s, u or a is never in order. A NULL conversation is one like any other. The
    summary of one conversation, about a hundred bytes a turn, has to fit into a task; its texts need not.
    """
    said = F.col("text")
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"),
                        F.col(role).alias("role"), F.col(text).alias("text"))
    order = ["conversation", "turn", "role", F.xxhash64("text")]
    rows = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id()))
    initial = F.substring("role", 1, 1)
    facts = rows.select("conversation", "turn", "row", "role", F.md5(said.cast("binary")).alias("digest"),
                        F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"),
                        F.when(F.coalesce(said.rlike(f"[^{WHITE}]"), F.lit(False)),
                               F.when(said.rlike(rf"[.!?][{WHITE}]*\z"), ".").otherwise("t")).otherwise("b").alias("fault"))
    firsts = facts.groupBy("conversation", "role", "digest").agg(F.min("row").alias("row")).select("row", F.lit(True).alias("new"))
    fault = F.when(F.col("new") | (F.col("fault") == "b"), F.col("fault")).otherwise("d")
    # Neighbouring rows have consecutive numbers, so a piece is known by its first row.
    pieces = facts.join(firsts, "row", "left").groupBy("conversation", F.floor(F.col("row") / piece).alias("piece")).agg(
        F.array_sort(F.collect_list(F.struct("row", "initial", fault.alias("fault")))).alias("turns"),
        F.min("turn").alias("low"), F.max("turn").alias("high"), F.size(F.collect_set("turn")).alias("count"))
    whole = Window.partitionBy("conversation")
    pieces = pieces.select(
        "conversation", "piece", F.col("turns")[0]["row"].alias("first"), "low", "high", F.col("count").alias("turns"),
        F.array_join("turns.initial", "").alias("roles"), F.array_join("turns.fault", "").alias("faults"),
        (F.col("piece") == F.min("piece").over(whole)).alias("starts"), (F.col("piece") == F.max("piece").over(whole)).alias("ends"))
    crossed = pieces.withColumn("crossings", F.arrow_udf(_crossings, CROSSINGS)("roles", "faults", "starts", "ends"))
    parts = F.struct("piece", "first", "low", "high", "turns", "roles", "faults", "crossings")
    repaired = stored(crossed.groupBy("conversation").agg(F.array_sort(F.collect_list(parts)).alias("pieces"))
                      .select("conversation", F.arrow_udf(_repairs, REPAIR)("pieces").alias("found")))
    found = repaired.select("conversation", "found.gaps", "found.blank", "found.duplicate", "found.truncated", "found.illegal",
                            "found.cost", F.array_join("found.edits.edit", "").alias("audit"))
    edits = repaired.select("conversation", F.inline("found.edits")).withColumnRenamed("role", "given")
    # An inserted turn has no text of its own; its row is the one that follows.
    old = rows.select("row", F.col("role").alias("old"), "text")
    edits = edits.join(old, "row", "left").select(
        "conversation", "row", "step", "edit", F.coalesce("given", "old").alias("role"),
        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"))
    return found, edits


def transcripts(edits: DataFrame, piece: int = PIECE) -> DataFrame:
    """Each repaired conversation as one text of ``role:text`` lines; those without a turn left are absent."""
    line = F.concat_ws(":", "role", "text")
    parts = edits.where("edit != 'D'").groupBy("conversation", F.floor(F.col("row") / piece).alias("piece")).agg(
        F.array_sort(F.collect_list(F.struct("row", "step", line.alias("line")))).alias("lines"))
    parts = parts.select("conversation", F.struct("piece", F.array_join("lines.line", "\n").alias("lines")).alias("part"))
    return parts.groupBy("conversation").agg(F.array_join(F.array_sort(F.collect_list("part"))["lines"], "\n").alias("transcript"))
