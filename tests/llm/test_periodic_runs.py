"""Periodic runs against a comparison of every word with every later one, on texts made here."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest

from tallyframe.llm import periodic_runs


def runs_by_force(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        same = [i + period < len(words) and words[i] == words[i + period] for i in range(len(words))]
        start = 0
        while start < len(words):
            stop = start
            while same[stop]:
                stop += 1
            if stop > start and stop + period - start >= max(6, 4 * period):
                found.setdefault((start, stop + period), period)
            start = stop + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def collapsed_by_force(words: list[str]) -> str:
    gone = {i for start, length, period in runs_by_force(words) for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up(rng: random.Random) -> list[str]:
    """Words from a small or large vocabulary, with phrases written out up to eight times."""
    kinds = rng.choice([1, 2, 3, 5, 50])
    text = [f"W{rng.randrange(kinds)}" for _ in range(rng.randrange(150))]
    for _ in range(rng.randrange(4)):
        phrase = [f"W{rng.randrange(kinds)}" for _ in range(rng.randrange(1, 40))]
        at = rng.randrange(len(text) + 1)
        text[at:at] = (phrase * 9)[: rng.randrange(len(phrase), 8 * len(phrase) + 1)]
    return text * rng.choice([1, 1, 1, 5])


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = [made_up(rng) for _ in range(400)]
    words += [["a", "A"] * 20, ["ab"[bin(i).count("1") % 2] for i in range(3000)], ["x"] * 5, ["x"] * 6, [f"n{i}" for i in range(3000)] * 5]
    return words


def test_runs_equal_brute_force(spark, texts):
    rows = [(i % 300, joined(i, t), 1, "x") for i, t in enumerate(texts)] + [(None, None, 1, "x"), (1, "", 1, "x"), (1, " \n", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int, collapsed string")
    got = periodic_runs.periodic_runs(docs)
    got = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in got.collect()), key=repr)
    expected = [(i, runs_by_force(words), collapsed_by_force(words)) for i, text, *_ in rows for words in [(text or "").split()]]
    assert got == sorted(expected, key=repr)


def joined(seed: int, words: list[str]) -> str:
    """The words with white space of any kind between them."""
    rng = random.Random(seed)
    return "".join(rng.choice([" ", "\n", "\t ", "\r\n", "\x0b"]) + w for w in words)


def test_the_densest_run_is_found_exactly(spark):
    lists = [[], [(3, 9, 2)], [(0, 10, 2), (5, 5, 1), (9, 51, 10)], [(0, 10**12 + 1, 10**6), (1, 10**12 + 2, 10**6)], [(7, 4, 1), (7, 8, 2)]]
    df = spark.createDataFrame([(x,) for x in lists], "runs array<struct<start: long, length: long, period: long>>")
    got = [r[0] and tuple(r[0]) for r in df.select(periodic_runs.densest(df["runs"])).collect()]
    assert got == [max(x, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2])) if x else None for x in lists]


def test_an_empty_table_has_no_runs(spark):
    assert periodic_runs.periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
