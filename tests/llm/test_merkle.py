"""The Merkle manifest against a plain version that holds all leaves at once."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from starmart.llm import merkle

COLUMNS = ["doc_id", "source", "text"]
SCHEMA = "doc_id long, source string, text string, place long, tree string, proof string"


def h(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row) -> str:
    return h("".join("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in COLUMNS))


def climb(nodes: list[str], siblings: dict[int, str]) -> str:
    """The root of ``nodes``; adds to each one's siblings."""
    owners = [[at] for at in range(len(nodes))]
    while len(nodes) > 1:
        for at, mine in enumerate(owners):
            run = nodes[at // 16 * 16:at // 16 * 16 + 16]
            for owner in mine:
                siblings[owner] = siblings.get(owner, "") + "".join(run[:at % 16] + run[at % 16 + 1:])
        owners = [sum(owners[at:at + 16], []) for at in range(0, len(nodes), 16)]
        nodes = [h("".join(nodes[at:at + 16])) for at in range(0, len(nodes), 16)]
    return nodes[0]


def expected(rows) -> list[tuple]:
    def order(row):
        return row["source"] is not None, (row["source"] or "").encode(), row["doc_id"] is not None, row["doc_id"] or 0, leaf(row)

    groups = [list(group) for _, group in groupby(sorted(rows, key=order), lambda row: row["source"])]
    inner = [{} for _ in groups]
    subroots = [climb([leaf(r) for r in g], siblings) for g, siblings in zip(groups, inner)]
    outer: dict[int, str] = {}
    root = climb(subroots, outer)
    return sorted((str(r["doc_id"]), leaf(r), subroots[n], root, inner[n].get(at, "") + outer.get(n, ""))
                  for n, g in enumerate(groups) for at, r in enumerate(g))


@pytest.fixture(scope="module")
def rows(spark):
    """A large group, lone rows, NULLs, repeats, and columns named like the operator's own."""
    made = [(n, "big", f"text é {n}", n, "x", None) for n in range(600)]
    made += [(2 ** 60 + n, f"s{n}", None, None, None, None) for n in range(20)]
    made += [(7, None, "a", 1, None, None), (8, None, "", 1, None, None), (None, "", "b", 1, None, None), (None, "big", None, 1, None, None),
             (5, "twice", "same", 1, None, None), (5, "twice", "same", 1, None, None)]
    return spark.createDataFrame(made, SCHEMA).repartition(5)


@pytest.mark.parametrize("levels", [1, 3])
def test_roots_and_proofs_equal_the_plain_version(rows, levels):
    found = merkle.manifest(rows, COLUMNS, levels=levels).collect()
    assert sorted((str(r["key"]), r["leaf"], r["subroot"], r["root"], "".join(r["proof"])) for r in found) == expected(rows.collect())
    assert all(r["verified"] and merkle.fold(r["leaf"], r["proof"]) == r["root"] for r in found)


def test_a_changed_row_is_found(rows):
    changed = rows.withColumn("now", F.when(F.col("doc_id") % 7 == 0, "other").otherwise(F.col("text")))
    found = merkle.manifest(changed, COLUMNS, found={"text": "now"}).collect()
    assert {r["key"] for r in found if not r["verified"]} == {7, *range(0, 600, 7)} | {2 ** 60 + n for n in range(20) if (2 ** 60 + n) % 7 == 0}


def test_lone_and_missing_rows(rows):
    lone = merkle.manifest(rows.where("doc_id = 3"), COLUMNS).first()
    assert lone["leaf"] == lone["subroot"] == lone["root"] == lone["folded_root"] and lone["proof"] == []
    assert merkle.manifest(rows.where("false"), COLUMNS).count() == 0
