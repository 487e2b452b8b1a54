"""Conversation repair against a plain search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import heapq
import random
import re
from itertools import count

import pytest

from starmart.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, row string, piece int"


def plain(roles: str, faults: str) -> tuple[int, str]:
    """The cheapest repair by trying paths in order of cost, then letters."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, letters, at, made = heapq.heappop(heap)
        if at == len(roles) and re.fullmatch("(s?(ua)+)?", made):
            return cost, letters
        state = at, made[-1:]
        if state in seen:
            continue
        seen.add(state)
        for role in "ua":
            heapq.heappush(heap, (cost + 3, letters + "I", at, made + role))
        if at < len(roles):
            heapq.heappush(heap, (cost + 4, letters + "D", at + 1, made))
            if faults[at] not in "bd":
                price = cost + 3 * (faults[at] == "t")
                heapq.heappush(heap, (price, letters + "K", at + 1, made + roles[at]))
                for role in "ua":
                    heapq.heappush(heap, (price + 3, letters + "R", at + 1, made + role))
        heap = [way for way in heap if re.fullmatch("(s?(ua)*u?)?", way[3])]
        heapq.heapify(heap)


def made_turns(seed: int, turns: int):
    rng = random.Random(seed)
    return ("".join(rng.choice("suauaua-") for _ in range(turns)), "".join(rng.choice("....tbd") for _ in range(turns)))


@pytest.mark.parametrize("seed", range(150))
def test_search_finds_the_cheapest_first_letters(seed):
    roles, faults = made_turns(seed, seed % 9)
    assert repair.cheapest(roles, faults, "", repair.ENDS, True) == plain(roles, faults)


@pytest.mark.parametrize("size", [1, 2, 5])
def test_pieces_give_the_same_repair(size):
    for seed in range(60):
        roles, faults = made_turns(seed, 11)
        parts = [(roles[at:at + size], faults[at:at + size]) for at in range(0, 11, size)]
        pieces = []
        for number, (own, wrong) in enumerate(parts):
            last = number == len(parts) - 1
            ways = [(before, goals[0], repair.cheapest(own, wrong, before, goals, last)) for before in ([""] if not number else repair.DUE)
                    for goals in ([repair.ENDS] if last else [(after,) for after in repair.DUE])]
            pieces.append({"crossings": [{"before": b, "after": a, "cost": w[0], "edits": w[1]} for b, a, w in ways if w]})
        cost, letters = repair._joined(pieces)
        assert (cost, "".join(letters)) == repair.cheapest(roles, faults, "", repair.ENDS, True)


@pytest.fixture(scope="module")
def turns(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (2, 0, "user", "Hi."), (2, 1, "user", "Hi."), (2, 5, "assistant", "cut off"),
            (3, 0, None, None), (4, None, "tool", "x."), (4, 3, "user", " \n"), (None, 1, "user", "Alone!"), (5, 1, "system", "Rules."),
            (5, 1, "system", "Rules."), (5, 2, "assistant", "Yes.")]
    rng = random.Random(3)
    number = count()
    rows += [(6, next(number), rng.choice(["user", "assistant"]), rng.choice(["Yes.", "No", f"Turn {n}.", ""])) for n in range(500)]
    return spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)


@pytest.mark.parametrize("piece", [3, 64])
def test_conversations(turns, piece):
    found, edits = repair.repair(turns, piece=piece)
    rows = {r["conversation"]: r for r in found.collect()}
    assert len(rows) == 7
    assert tuple(rows[1])[1:] == (0, 0, 0, 0, 0, 0, "KK")
    assert tuple(rows[2])[1:] == (3, 0, 1, 1, 1, 7, "KDK")
    assert tuple(rows[3])[1:] == (0, 1, 0, 0, 0, 4, "D")
    assert tuple(rows[4])[1:] == (0, 1, 0, 0, 1, 8, "DD")
    assert rows[None]["audit"] == "KI" and rows[5]["audit"] == "KDIK" and rows[5]["illegal"] == 2
    texts = {r["conversation"]: r["transcript"] for r in repair.transcripts(edits, piece).collect()}
    assert texts[1] == "user:Hi.\nassistant:Hello." and texts[None] == "user:Alone!\nassistant:"
    assert texts[5] == "system:Rules.\nuser:\nassistant:Yes." and 3 not in texts
    # The long conversation, in one piece.
    own = sorted((r for r in turns.collect() if r["conv_id"] == 6), key=lambda r: r["turn"])
    seen, faults = set(), ""
    for r in own:
        faults += "b" if not r["text"] else "d" if (r["role"], r["text"]) in seen else "." if r["text"][-1] == "." else "t"
        seen.add((r["role"], r["text"]))
    assert rows[6]["blank"] == faults.count("b") and rows[6]["duplicate"] == faults.count("d")
    roles = "".join(r["role"][0] for r in own)
    kept = [at for at in range(500) if faults[at] not in "bd"]
    assert (rows[6]["cost"], rows[6]["audit"].count("K") + rows[6]["audit"].count("R") + rows[6]["audit"].count("D")) == (
        plain("".join(roles[at] for at in kept), "".join(faults[at] for at in kept))[0] + 4 * (500 - len(kept)), 500)
    assert re.fullmatch(r"(user:.*\nassistant:.*\n?)+", texts[6])


def test_no_turns(turns):
    found, edits = repair.repair(turns.where("false"))
    assert found.count() == 0 and edits.count() == 0 and repair.transcripts(edits).count() == 0
