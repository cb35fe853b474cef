"""Mixing, token counts, page text and the trained classifiers, on rows made here and by held-out accuracy."""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest

from tallyframe.llm import hashing, html_text, mixing, quality, token_counts, toxicity

SCHEMA = "doc_id long, text string, source string, size string, block int, start int, toxic int, quality int"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, s, "x", 1, 2, 3, 4) for i, t, s in rows], SCHEMA)


def test_word_hashes_depend_on_the_word_alone(monkeypatch):
    monkeypatch.setattr(hashing, "BLOCK", 64)
    rng = random.Random(1)
    texts = [None, "", " ", "a", *("".join(rng.choice("ab é\t\nZ") for _ in range(rng.randrange(300))) for _ in range(200)), "x" * 1000]
    hashes, at = hashing.word_hashes(pa.array(texts))
    seen = {}
    for row, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").replace("Z", "z"))
        assert at[row + 1] - at[row] == len(words)
        for word, h in zip(words, hashes[at[row] : at[row + 1]]):
            assert seen.setdefault(word, h) == h
    assert len(set(seen.values())) == len(seen)


def test_mix_meets_targets(spark):
    rng = random.Random(4)
    rows = [(i, " ".join("w" * rng.randrange(1, 9) for _ in range(rng.randrange(0, 400))), "big" if i % 3 else f"s{i % 7}") for i in range(900)]
    rows += [(1000, None, None), (1001, "only one of these", None), (1002, "", "empty"), (1002, "", "empty"), (None, "three more words", "s1")]
    got = mixing.taken_words(documents(spark, rows), block_words=64).collect()
    sizes = {}
    for _, t, s in rows:
        sizes[s] = sizes.get(s, 0) + len((t or "").split())
    assert sorted((r.doc_id or 0, r.size) for r in got) == sorted((i or 0, len((t or "").split())) for i, t, _ in rows)
    assert all(r.taken <= 2 * r.size and r.source_size == sizes[r.source] for r in got)
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, total, free = {}, 1.5 * sum(sizes.values()), set(sizes)
    while free:
        level = (total - sum(target.values())) / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * level >= 2 * sizes[s]}
        target |= {s: 2 * sizes[s] if full else weight[s] * level for s in full or free}
        free -= full or free
    for s in sizes:
        mine = [r for r in got if r.source == s]
        assert abs(mine[0].target - target[s]) < 1e-6
        assert abs(sum(r.taken for r in mine) - target[s]) <= 2 * 64
    again = mixing.taken_words(documents(spark, rows).repartition(5), block_words=64).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, got))


def test_mixed_blocks_hold_the_words_of_their_documents(spark):
    rows = [(i, "  ".join(f"d{i}w{k}" for k in range(i * 7 % 50)), f"s{i % 3}") for i in range(60)]
    got = mixing.mixed_blocks(documents(spark, rows), block_words=32, shard_blocks=8).collect()
    texts = {i: t.split() for i, t, _ in rows}
    streams = {}
    for r in got:
        words = r.text.split(" ")
        assert len(words) <= 32 and list(dict.fromkeys(int(w[1:].split("w")[0]) for w in words)) == list(r.doc_ids)
        assert all(w in texts[int(w[1:].split("w")[0])] for w in words)
        streams.setdefault((r.source, r.block), set()).add(r.text)
    assert all(len(t) == 1 for t in streams.values())
    assert len({r.shard for r in got}) > 1


def test_taken_words_are_those_of_the_mix(spark):
    """Sources without any words take part in the targets of both."""
    rows = [(i, " ".join(f"d{i}w{k}" for k in range(i * 37 % 900)), f"s{i % 3}") for i in range(90)] + [(100, "", "a"), (101, None, "s11")]
    found = {}
    for r in mixing.mixed_blocks(documents(spark, rows)).collect():
        assert sum(r.doc_words) == len(r.text.split(" "))
        for word in r.text.split(" "):
            i = int(word[1:].split("w")[0])
            found[i] = found.get(i, 0) + 1
    assert {r.doc_id: r.taken for r in mixing.taken_words(documents(spark, rows)).collect()} == {i: found.get(i, 0) for i, _, _ in rows}


def test_tokens_of_sections(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("no vocabulary at hand")
    rows = [(1, None, "s"), (2, "", "s"), (3, "one line\nand 'another'\n\n", "s"), (4, "Überéß  日本語 \U0001f600\n" * 50, "s"), (5, "a" * 50000, "s")]
    path = os.path.join(folder, token_counts.RANKS_FILE)
    for rule in ("first", "middle", "last"):
        got = {r.doc_id: r for r in token_counts.token_counts(documents(spark, rows), path, rule=rule).collect()}
        for i, text, _ in rows:
            assert len(got[i].section_tokens) == (text or "").count("\n") + 1 and sum(got[i].section_tokens) == got[i].n_tokens
        assert got[1].n_tokens == got[2].n_tokens == 0 < got[3].n_tokens


def test_very_long_white_space_keeps_its_tokens(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("no vocabulary at hand")
    path = os.path.join(folder, token_counts.RANKS_FILE)
    with open(path, "rb") as file:
        encoding, _ = token_counts.vocabulary(file.read())
    for space in (" ", "\n", " \n", "\u3000"):  # these lengths can still be encoded in one piece
        for end in ("", "b", "\x1fb", "\nb"):
            text = f"a{space * 10001}{end} c{space * 15000}"
            assert token_counts.encoded(encoding, text).tolist() == encoding.encode(text, disallowed_special=())
    rows = [(1, "a" + " " * 2_000_000 + "b", "s"), (2, "\n" * 2_000_001, "s")]
    got = {r.doc_id: r.n_tokens for r in token_counts.token_counts(documents(spark, rows), path).collect()}
    assert got == {1: 2_000_001, 2: 1_000_001}


def test_tokens_that_cross_a_border():
    lengths, starts = np.array([3, 4, 2]), np.array([0, 4])  # the second token has bytes 3 to 6
    assert list(token_counts.attributed(lengths, starts, "first")) == [2, 1]
    assert list(token_counts.attributed(lengths, starts, "middle")) == [1, 2]
    assert list(token_counts.attributed(lengths, starts, "last")) == [1, 2]


#: A made-up page with everything that is not its article, and unclosed tags.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a = "</p>";</script></head><body>
<nav><a href="/">Home</a></nav><div class="ad">Buy this now.</div><article><h1>A  title</h1><p><b>First &amp; <i>fore</i>most.<br>Still first.
<p>Second.</p></article><div class="comments"><p>I liked this article a lot, thank you.</p></div><footer>&copy; 2020</footer>"""


def test_page_text(spark):
    rows = [(i, f"u{i}", PAGE) for i in range(30)] + [(100, None, None), (101, "u", ""), (102, "u", "no markup at all"), (103, "u", "<p>cut &am"), (104, "u", "<" * 500)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.extracted(pages).collect()}
    assert len(got) == len(rows)
    assert {got[i] for i in range(30)} == {"A title\nFirst & foremost. Still first.\nSecond."}
    assert got[100] == got[101] == "" and got[102] == "no markup at all"
    assert html_text.extracted(pages.limit(0)).count() == 0


def test_article_inside_a_wrapper_that_names_other_parts(spark):
    """Made-up pages: the classes of a wrapper or of the article itself name a sidebar or comments."""
    wrapped = PAGE.replace("<article>", '<div class="layout has-sidebar"><article>').replace("</article>", '</article><div class="sidebar">More.</div></div>')
    named = PAGE.replace("<article>", '<article class="post has-comments">')
    long = "<p>Third, with a few more words, so that most of the text is here.</p></article>"
    rows = [(i, "u", PAGE) for i in range(30)] + [(100, "u", wrapped.replace("</article>", long)), (101, "u", named.replace("</article>", long))]
    got = {r.page_id: r.text for r in html_text.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    article = "A title\nFirst & foremost. Still first.\nSecond."
    assert got[0] == article
    assert got[100] == got[101] == article + "\nThird, with a few more words, so that most of the text is here."


def test_forms_around_the_page_and_in_it(spark):
    """Made-up pages: one form holds everything, another one is a search field with its label."""
    search = '<form action="/s"><label>Find pages</label> <input name="q"><button>Go</button></form>'
    page = PAGE.replace("<nav>", f"{search}<nav>")
    whole = page.replace(search, "").replace("<body>", '<body><form id="page">').replace("First &amp;", "First of many words &amp;") + "</form>"
    rows = [(i, "u", page) for i in range(30)] + [(100, "u", whole)]
    got = {r.page_id: r.text for r in html_text.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0] == "A title\nFirst & foremost. Still first.\nSecond."
    assert got[100] == "A title\nFirst of many words & foremost. Still first.\nSecond."


def test_many_open_elements_are_parsed_quickly():
    begin = time.perf_counter()
    page = html_text.parsed("<div>" * 50000 + "text</nav></b>")
    assert len(page.elements) == 50001 and time.perf_counter() - begin < 5


def test_pages_of_a_site_that_marks_no_article(spark):
    """Made-up pages built of div elements, with a list of links that no class names."""
    page = """<header>The site</header><nav><a href="/">Home</a></nav><div class="x1"><a href="/a">One page</a> <a href="/b">Another page</a></div>
    <div class="x2"><h2><a href="/c">A title</a></h2><p>Some text with <a href="/d">a link</a> in it, and more text.</p></div><footer>2020</footer>"""
    pages = spark.createDataFrame([(i, "u", page) for i in range(5)], "page_id long, url string, html string")
    assert {r.text for r in html_text.extracted(pages).collect()} == {"A title\nSome text with a link in it, and more text."}


def test_nothing_is_kept_inside_what_goes():
    page = html_text.parsed("<div><p>long text of the outer part</p><section><p>aa</p><p>bb</p></section></div>")
    tags = [e.tag for e in page.elements]
    margin = np.array([3.0 if t == "p" else 0.0 for t in tags])
    margin[tags.index("section")] = 0
    for kept in (html_text.chosen(page, margin), html_text.chosen(page, -margin), html_text.chosen(page, margin[::-1])):
        assert all(kept[e.parent] for i, e in enumerate(page.elements[1:], 1) if kept[i])


def accuracy(found, labels, column):
    truth = {r.doc_id: r[column] for r in labels.collect()}
    rows = [(r.predicted, truth[r.doc_id]) for r in found.collect() if r.held_out and truth.get(r.doc_id) is not None]
    right = sum(p == t for p, t in rows) / len(rows)
    return right, sum(p == t == 1 for p, t in rows) / max(1, sum(t for _, t in rows))


@pytest.mark.parametrize("query, column, least", [(toxicity.document_toxicity, "toxic", 0.6), (quality.document_quality, "quality", 0.95)])
def test_held_out_accuracy(spark, data_root, query, column, least):
    folder = os.path.join(data_root, "sf0.1")
    right, recall = accuracy(query(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"), column)
    assert right >= 0.95 and recall >= least


def test_scores_do_not_depend_on_partitions(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    for scored in (toxicity.scored, quality.scored):
        first, again = (sorted(map(tuple, scored(d, labels).collect())) for d in (docs, docs.repartition(7)))
        assert first == again


def test_scores_without_labels_or_documents(spark):
    docs = documents(spark, [(1, None, "s"), (2, "", "s"), (3, "some words", "s"), (None, "more", "s")])
    none = spark.createDataFrame([(1, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    for scored in (toxicity.scored, quality.scored):
        assert all(0 <= r.score <= 1 for r in scored(docs, none).collect())
        assert scored(docs.limit(0), none.limit(0)).count() == 0
