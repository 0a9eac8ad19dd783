"""The corpus pipeline and its stages on rows with nulls, repeats and clashing names."""

import random

import pytest

import corpus_pipeline
from starforge.session import work_dir

#: Extra columns are named like those the stages could use themselves.
EXTRA = ["kept_id", "kept", "removed_lines", "mix_size", "mix_copies", "text_hash", "component_id", "run"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in EXTRA)


def text(seed, n=80):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(3000)}" for _ in range(n))


def rows(spark, pairs):
    return spark.createDataFrame([(i, t, "en", "ab"[n % 2], len(t or ""), *EXTRA) for n, (i, t) in enumerate(pairs)], SCHEMA)


def pairs_of(docs):
    return sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=str)


@pytest.fixture(scope="module")
def folder(spark):
    """Two thirds of the texts are good; the others are full of symbols."""
    path = work_dir(spark, "corpus")
    pairs = [*((i, text(i)) for i in range(60)), *((i, " ".join(w + "$$$" for w in text(i).split())) for i in range(60, 90)),
             (None, text(200)), (None, None), (7, text(7)), (3, None), (91, "")]
    rows(spark, pairs).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(0, 90, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_quality_rules_keep_rows_without_an_id(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.quality_rules(spark, docs, folder)
    assert kept.columns == docs.columns
    assert pairs_of(kept) == sorted([*((i, text(i)) for i in range(60)), (None, text(200)), (7, text(7))], key=str)


def test_line_dedup_drops_only_texts_that_it_empties(spark, folder):
    passage = text(1, 30)
    docs = rows(spark, [(1, passage), (2, passage), (3, f"{text(2)}\n{passage}"), (None, passage), (4, ""), (5, None), (6, " ")])
    found = corpus_pipeline.line_dedup(spark, docs, folder)
    assert found.columns == docs.columns
    assert pairs_of(found) == sorted([(1, passage), (3, text(2) + "\n"), (None, passage), (4, ""), (5, None), (6, " ")], key=str)
    assert all(r["n_chars"] == len(r["text"]) and r["removed_lines"] == "removed_lines" for r in found.where("text is not null").collect())


def test_near_dedup_keeps_one_of_each_group(spark, folder):
    near = text(1).rsplit(" ", 1)[0] + " other"
    docs = rows(spark, [(1, text(1)), (1, text(1)), (2, near), (None, text(1)), (None, text(3)), (None, text(3)), (4, ""), (5, None), (4, text(5)), (5, None)])
    found = corpus_pipeline.near_dedup(spark, docs, folder)
    assert found.columns == docs.columns
    kept = pairs_of(found)
    assert len(kept) == 5 and {(None, text(3)), (4, ""), (5, None), (4, text(5))} <= set(kept)


def test_source_mix_returns_own_columns(spark, folder):
    docs = rows(spark, [(i, text(i)) for i in range(40)] + [(None, None)])
    found = corpus_pipeline.source_mix(spark, docs, folder)
    assert found.columns == docs.columns
    assert all(r["mix_size"] == "mix_size" and r["mix_copies"] == "mix_copies" for r in found.collect())


def test_all_stages_run_on_the_corpus_and_on_an_empty_one(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    ids = {r["doc_id"] for r in pieces}
    assert len(ids) > 30 and ids <= {*range(60), None}
    empty = work_dir(spark, "corpus")
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").where("1 = 0").write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
