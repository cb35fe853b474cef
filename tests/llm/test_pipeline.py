"""The stages of the corpus pipeline on rows made here, whose ids repeat or are missing."""

from __future__ import annotations

import random

import corpus_pipeline
from tallyframe.llm import decontamination, exact_dedup, near_dedup, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], SCHEMA)


def kept(df) -> list[tuple]:
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=repr)


def words(rng, n) -> list[str]:
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def test_one_row_of_each_text_stays(spark):
    rng = random.Random(1)
    a, b, c = (" ".join(words(rng, 60)) for _ in range(3))
    rows = [(1, a), (1, a), (2, a), (None, a), (1, b), (None, c), (None, c), (3, a.replace(" ", "  "))]
    for stage in (exact_dedup.drop_exact_copies, lambda docs: near_dedup.drop_near_copies(exact_dedup.drop_exact_copies(docs))):
        assert kept(stage(documents(spark, rows))) == sorted([(1, a), (1, b), (None, c)], key=repr)
    near = " ".join([*a.split()[:-1], "other"])
    assert kept(near_dedup.drop_near_copies(documents(spark, [(None, a), (5, near), (5, b), (7, ""), (8, None)]))) == sorted(
        [(5, near), (5, b), (7, ""), (8, None)], key=repr
    )


def test_rejected_rows_go_whatever_their_id(spark):
    rng = random.Random(2)
    item = " ".join(words(rng, 40))
    clean = [(i, " ".join(words(rng, 50))) for i in range(400)]
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    rows = [*clean, (None, item), (3, f"{item} more words"), (None, "clean words")]
    assert kept(decontamination.drop_leaks(documents(spark, rows), bench)) == sorted([*clean, (None, "clean words")], key=repr)
    toxic = [(1000 + i, " ".join([*words(rng, 30), *["vilest", "insults"] * 3])) for i in range(60)]  # made-up stand-ins for toxic words
    labels = spark.createDataFrame([(i, 1, 1) for i, _ in toxic] + [(i, 1, 0) for i, _ in clean], "doc_id long, quality int, toxic int")
    rows = [*clean, *toxic, (None, toxic[0][1]), (5, toxic[1][1]), (None, "clean words")]
    assert kept(toxicity.drop_toxic(documents(spark, rows), labels)) == sorted([*clean, (None, "clean words")], key=repr)


def test_the_pipeline_mixes_what_it_keeps(spark, tmp_path):
    rng = random.Random(3)
    clean = [(i, " ".join(words(rng, 80))) for i in range(60)]
    item = " ".join(words(rng, 40))
    bad = [(100, clean[0][1]), (101, " ".join([*clean[1][1].split()[:-1], "other"])), (102, item), (None, clean[2][1])]
    documents(spark, clean + bad).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(i, 1, 0) for i, _ in clean], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    mix = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {i for r in mix for i in r.doc_ids} == {i for i, _ in clean}
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "exact_dedup", "near_dedup", "decontamination", "source_mix"]
