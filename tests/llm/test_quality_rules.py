"""Quality rules: statistics against a plain count, and rules learned from made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pandas as pd
import pytest

from starmart.llm import quality_rules as rules

WORDS = [f"word{n}" for n in range(200)]
ODD_TEXTS = [None, "", " \n\t", "one", "a b c", "é ü", "x\n\nx\ny x \n x", "A" * 50_000, "same " * 40, "# $ % & | < > *", "\x0b\x0c\r a"]


def plain_statistics(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[at:at + 8]) for at in range(len(words) - 7)]
    repeated = {at + n for at, window in enumerate(windows) if windows.count(window) > 1 for n in range(8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            sum(line in lines[:at] for at, line in enumerate(lines)), len(repeated), len(set(words)), len(lines))


@pytest.mark.parametrize("seed", range(40))
def test_statistics_equal_a_plain_count(seed):
    rng = random.Random(seed)
    text = "".join(rng.choice(WORDS[:rng.choice([2, 3, 200])]) + rng.choice(" \n  #") for _ in range(seed * 4))
    for value in (text, text + text, ODD_TEXTS[seed % len(ODD_TEXTS)]):
        assert rules.text_statistics(value)[:7] == plain_statistics(value)


def test_windows_are_compared_where_their_numbers_agree(monkeypatch):
    ids = np.array([*range(1, 10), *range(20, 28), *range(1, 10)], np.uint64)
    assert rules._repeated(ids) == 18
    # With one number for all windows only the comparison tells them apart.
    monkeypatch.setattr(rules, "FACTOR", np.uint64(0))
    assert rules._repeated(ids) == 18


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    rows = []
    for key in range(600):
        words = [rng.choice(WORDS) for _ in range(rng.randrange(25, 90))]
        kind = key % 5
        if kind == 0:
            words = [word + "###" for word in words]
        elif kind == 1:
            words = [word.upper() for word in words]
        rows.append((key, " ".join(words), int(kind > 1), "x", 1))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, row string, kept int")


def test_rules_hold_on_texts_they_were_not_learned_from(labelled):
    learned = rules.train(labelled, labelled.where("doc_id < 400"))
    assert 2 <= len(learned) <= 4
    unseen = rules.judge(labelled, learned).where("row.doc_id >= 400").select("row.quality", "kept", "rejected_by").collect()
    assert sum(bool(r["quality"]) != r["kept"] for r in unseen) <= 2
    assert all((r["rejected_by"] is None) == r["kept"] for r in unseen)


def test_odd_texts_and_tables(spark, labelled):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    found = rules.judge(docs, rules.train(labelled, labelled.where("false"))).select("row.doc_id", "base_failed", "kept").collect()
    assert len(found) == len(ODD_TEXTS) and all(r["base_failed"] and not r["kept"] for r in found)
    assert rules.train(docs, labelled.select("doc_id", "quality")) == []
    assert rules.judge(docs.where("false"), []).count() == 0


def test_a_list_without_both_kinds_has_no_rules():
    rows = pd.DataFrame({feature: np.arange(9.0) for feature in rules.FEATURES})
    assert rules.learn(rows, np.ones(9, bool)) == rules.learn(rows, np.zeros(9, bool)) == rules.learn(rows[:0], np.zeros(0, bool)) == []
