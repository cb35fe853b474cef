"""Near repeats, hot spots and place names against brute force, on rows made here."""

from __future__ import annotations

import random
import time
from datetime import datetime, timedelta

from tallyframe.operators.linking import linked_groups
from tallyframe.operators.places import near_repeats
from tallyframe.operators.spelling import core, similar_names

REPORT = "id long, primary_type string, date string, x_coordinate string, y_coordinate string"


def test_near_repeats_with_one_very_frequent_place(spark):
    rng = random.Random(2)
    rows = []
    for i in range(900):
        at = datetime(2015, 2, 1) + timedelta(minutes=rng.randrange(60 * 24 * 60))
        x, y = (0, 0) if i % 3 else (rng.randrange(-1500, 1500), rng.choice([0, 600, 800, 1000, rng.randrange(-1500, 1500)]))
        rows.append((i, rng.choice(["THEFT", "theft", ""]), at, str(x), str(y)))
    start = datetime(2015, 3, 1)
    rows += [(1000, "EDGE", start, "5", "5"), (1001, "EDGE", start + timedelta(days=14), "605", "805"), (1002, "EDGE", start + timedelta(days=14, seconds=1), "5", "5")]
    rows += [(1003, "EDGE", start + timedelta(days=14), "5", "5"), (1004, "EDGE", start, "", "5"), (1005, "EDGE", start, "5", "5.5"), (1006, "EDGE", start, "5", None)]

    def whole(text):
        return int(text) if text and text.lstrip("-").isdigit() else None

    points = [(i, kind, at, whole(x), whole(y)) for i, kind, at, x, y in rows]
    expected = {}
    for i, kind, at, x, y in points:
        near = (
            1
            for j, other, then, u, v in points
            if j != i and other == kind and u is not None and v is not None and timedelta(0) < at - then <= timedelta(days=14) and (x - u) ** 2 + (y - v) ** 2 <= 10**6
        )
        expected[i] = None if x is None or y is None else sum(near)
    df = spark.createDataFrame([(i, k, at.strftime("%m/%d/%Y %I:%M:%S %p"), x, y) for i, k, at, x, y in rows], REPORT)
    assert {r["id"]: r["earlier_nearby"] for r in near_repeats(df).collect()} == expected
    assert expected[1001] == 1 and expected[1002] == 2


def alike(a: str, b: str) -> bool:
    if a == b:
        return True
    if min(len(a), len(b)) < 8 or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        differ = [(x, y) for x, y in zip(a, b) if x != y]
        return len(differ) == 1 and all(c.isalpha() for c in differ[0])
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short and long[i].isalpha() for i in range(len(long)))


def test_place_names_are_grouped_like_all_pairs(spark):
    rng = random.Random(5)
    names = ["CAFÉ / BAR", "Cafe bar", "CAFÉ-BAR", "BAR", "BAS", "", " ", "GATE 1 NORTH", "GATE 2 NORTH", "GATES 1 NORTH", "STRASSE", " STREET"]
    for base in ("PARKING LOT", "RESIDENCE PORCH", "ROUTE 66 HOTEL"):
        for _ in range(25):
            name = list(base)
            for _ in range(rng.randrange(3)):
                at = rng.randrange(len(name))
                name[at : at + rng.randrange(2)] = rng.choice(["", "Q", "7", "é", " "])
            names.append("".join(name))
    rows = [(n,) for n in names for _ in range(rng.randrange(1, 4))] + [(None,)]
    count = {n: sum(r[0] == n for r in rows) for n in names}
    group = {n: {n} for n in count}
    for a in count:
        for b in count:
            if group[a] is not group[b] and alike(core(a), core(b)):
                group[a] |= group[b]
                for n in group[a]:
                    group[n] = group[a]
    expected = {(n, min(g, key=lambda s: (-count[s], s)), count[n], sum(count[s] for s in g)) for n, g in group.items()}
    assert {tuple(r) for r in similar_names(spark.createDataFrame(rows, "place string"), "place").collect()} == expected


def test_linked_groups_of_chains(spark):
    links = [(f"{i:03}", f"{i + 1:03}") for i in range(60)] + [("x", "y"), ("z", "y"), ("q", "q"), (None, "a")]
    got = {r["value"]: r["head"] for r in linked_groups(spark.createDataFrame(links, "a string, b string")).collect()}
    assert got == {**{f"{i:03}": "000" for i in range(61)}, "x": "x", "y": "x", "z": "x", "q": "q"}


def test_near_repeats_of_a_crowded_place(spark):
    """5,000 reports that are all near each other: 12 million pairs, none of which may become a row."""
    rows = spark.range(5000).selectExpr(
        "id", "'THEFT' AS primary_type", "date_format(timestamp'2015-03-01' + make_interval(0, 0, 0, 0, 0, 0, id), 'MM/dd/yyyy hh:mm:ss a') AS date",
        "string(id % 700) AS x_coordinate", "string(id % 701) AS y_coordinate",
    )
    rows = rows.localCheckpoint()
    begun = time.monotonic()
    assert {r["id"]: r["earlier_nearby"] for r in near_repeats(rows).collect()} == {i: i for i in range(5000)}
    assert time.monotonic() - begun < 15
