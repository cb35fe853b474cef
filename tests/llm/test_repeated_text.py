"""Repeated byte strings and the order of suffixes against brute force, on texts made here."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tallyframe.llm import repeated_text
from tallyframe.llm.suffix_order import common, suffix_order

LENGTH = 60


def cut_by_force(texts: list[str | None], length: int) -> list[tuple[int, int, bytes]]:
    """Bytes, removed stretches and what is left of each text."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    found = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = True
        found.append((len(d), int((np.diff(gone.astype(int)) == -1).sum()), bytes(b for b, g in zip(d, gone) if not g)))
    return found


def letters(rng: random.Random, n: int, alphabet: str = "abcdefgh éü") -> str:
    return "".join(rng.choice(alphabet) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Passages shared with other surroundings, whole and near copies, periodic texts, and texts around the length."""
    rng = random.Random(8)
    passages = [letters(rng, n) for n in (59, 60, 61, 75, 90, 120, 400)]
    found = [letters(rng, rng.randrange(40)) + rng.choice(passages) + letters(rng, rng.randrange(40)) for _ in range(150)]
    base = letters(rng, 500)
    for _ in range(60):  # each differs from the others in one or two places
        copy = list(base)
        for _ in range(rng.randrange(3)):
            copy[rng.randrange(500)] = rng.choice("XYZ")
        found.append("".join(copy))
    common_part = letters(rng, 70)
    found += [letters(rng, 50) + common_part[rng.randrange(6) : 70 - rng.randrange(6)] + letters(rng, 50) for _ in range(300)]
    found += ["ab" * 100, "ab" * 30, "ab" * 31, "x" * 59, "x" * 60, "x" * 61, base[:60], base, base, "", None, letters(rng, 3000) * 2, letters(rng, 30000)]
    return found


def test_texts_without_repeats_equal_brute_force(spark, texts):
    rows = [(i % 500 if i % 50 else None, t, 1, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, at int, gram string").repartition(5)
    expected = sorted(((r[0],) + f for r, f in zip(rows, cut_by_force(texts, LENGTH))), key=repr)
    for batch in ("10000", "16"):  # small batches split the grams that many texts share
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
        try:
            got = repeated_text.without_repeats(docs, LENGTH).collect()
        finally:
            spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        assert sorted(((r.doc_id, r.n_bytes, len(r.removed), bytes(r.kept)) for r in got), key=repr) == expected
        assert all(sum(s.end - s.begin for s in r.removed) == r.n_bytes - len(r.kept) for r in got)


def test_long_texts_are_read_in_parts(texts, monkeypatch):
    """The anchors do not depend on where a text is parted, but for the windows that they list together."""
    data = np.frombuffer("".join(t or "" for t in texts).encode(), np.uint8)

    def windows():
        found = repeated_text.anchored(data, np.array([len(data)]), LENGTH)
        return {(int(x), int(p)) for place, first, last, *_ in found for p, a, b in zip(place, first, last) for x in range(a, b + 1)}

    whole = windows()
    monkeypatch.setattr(repeated_text, "BLOCK", 1000)
    assert windows() == whole and len(whole) == len(data) - LENGTH + 1


def test_suffix_order():
    rng = random.Random(3)
    texts = ["ab" * 200 + "a", letters(rng, 300, "ab"), "a" * 100, "b" + "a\0" * 70, letters(rng, 80) * 4]
    strings = [t.encode()[i:] for t in texts for i in range(len(t) + 1)] + [b"a" * 50] * 5
    rng.shuffle(strings)
    order, shared = suffix_order(strings)
    assert [strings[i] for i in order] == sorted(strings)
    assert shared.tolist() == [0] + [common(strings[a], strings[b]) for a, b in zip(order, order[1:])]
    assert common(b"abc", b"abd") == 2 and common(b"ab", b"abc") == 2 and common(b"", b"a") == 0


def test_an_empty_table_has_no_repeats(spark):
    assert repeated_text.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
