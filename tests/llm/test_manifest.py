"""Merkle manifests against trees built one by one, on rows made here."""

from __future__ import annotations

import hashlib

import pytest

from tallyframe.llm import manifest

#: Columns that clash with names the operator uses itself.
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, at int, node string, members int, hash string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The last node left, and the neighbours of each first node on the way to it."""
    paths, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(place):
            begin = at // 16 * 16
            paths[i].append(("".join(nodes[begin:at]), "".join(nodes[at + 1 : begin + 16])))
            place[i] = at // 16
        nodes = [sha(*nodes[b : b + 16]) for b in range(0, len(nodes), 16)]
    return nodes[0], paths


def proofs_by_force(rows) -> list[tuple]:
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: sorted(groups[s], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for s in names}
    trees = {s: tree([leaf(r) for r in members[s]]) for s in names}
    root, above = tree([trees[s][0] for s in names])
    return sorted(
        (repr(r[0]), leaf(r), trees[s][0], root, path + above[k]) for k, s in enumerate(names) for r, path in zip(members[s], trees[s][1])
    )


def row(i, source, text="some text"):
    return (i, source, None, 9, text, 1, "x", 2, "y")


CASES = {
    "one row": [row(1, "a")],
    "one group": [row(i, None) for i in range(40)],
    "groups of one": [row(i, f"s{i}") for i in range(20)],
    "uneven": [row(i, "big", f"text {i}") for i in range(300)] + [row(1000 + i, "É" if i % 2 else "z") for i in range(32)] + [row(2000, None), row(2001, "")],
    "odd rows": [row(None, "a"), row(None, "a", None), row(3, "a", ""), row(3, "a", "other"), row(4, "a", "long " * 9999), row(5, "a"), row(5, "a"), row(5, "b")],
}


@pytest.mark.parametrize("case", CASES)
def test_proofs_equal_a_plain_tree(spark, case):
    docs = spark.createDataFrame(CASES[case], SCHEMA).repartition(3)
    found = manifest.merkle_proofs(docs)
    got = found.select("*", manifest.folded(found["leaf"], found["proof"]).alias("folded")).collect()
    assert all(r.folded == r.root for r in got)
    assert sorted((repr(r.doc_id), r.leaf, r.subroot, r.root, [tuple(p) for p in r.proof]) for r in got) == proofs_by_force(CASES[case])


def test_a_changed_row_does_not_fold_to_the_root(spark):
    docs = spark.createDataFrame(CASES["uneven"], SCHEMA)
    changed = manifest.leaf_hash([docs[c] if c != "text" else manifest.F.concat("text", manifest.F.lit(" ")) for c in manifest.COLUMNS])
    found = manifest.merkle_proofs(docs, extra={"changed": changed})
    assert found.where(manifest.folded(found["changed"], found["proof"]) == found["root"]).count() == 0


def test_an_empty_table_has_no_proofs(spark):
    assert manifest.merkle_proofs(spark.createDataFrame([], SCHEMA)).count() == 0
