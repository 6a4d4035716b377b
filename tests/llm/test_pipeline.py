"""The whole pipeline over small made-up tables."""

import random

import pytest

import corpus_pipeline


def words(rng, n):
    return " ".join("".join(rng.choices(["ka", "lo", "mi", "ten", "ra"], k=3)) for _ in range(n))


def tables(spark, folder, rows, items):
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


@pytest.mark.parametrize("lang", ["xx", None])
def test_labelled_and_unlabelled_documents(spark, workdir, lang):
    """Copies and benchmark passages go, everything else stays, whether languages are known or not."""
    rng = random.Random(14)
    texts = [words(rng, 80) for _ in range(60)]
    item = words(rng, 30)
    rows = [(i, t, lang, "a", len(t)) for i, t in enumerate([*texts, texts[0], texts[1] + " ende", item + " " + words(rng, 9)])]
    tables(spark, workdir, rows, [("q", item), ("r", None)])
    got = corpus_pipeline.run(spark, workdir)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    # One source's target is its own size, so the mix takes each document once.
    assert sorted(r.doc_id for r in got.collect()) == [*range(1, 61)]


def test_no_documents(spark, workdir):
    tables(spark, workdir, [], [])
    assert corpus_pipeline.run(spark, workdir).count() == 0
