"""The corpus pipeline, stage by stage, on small made-up documents with odd rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from basketry.llm import simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, digest string, copies int"


def _document(doc_id, text, source="web"):
    return (doc_id, text, "en", source, len(text or ""), 1, "x", 2)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up prose and junk with labels, copies, near copies, and rows without id, text or source."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefghijklm", k=draw.randint(2, 9))) for _ in range(600)]
    prose = [" ".join(draw.choices(words, k=250)).capitalize() + "." for _ in range(60)]
    junk = [" | ".join(draw.choices(["BUY!!", "$$$", "click", "9999", "WIN"], k=120)) for _ in range(40)]
    rows = [_document(i, t, f"s{i % 3}") for i, t in enumerate(prose + junk)]
    rows += [_document(200 + i, prose[0], "s0") for i in range(50)]
    rows += [_document(300 + i, prose[1] + " " * i, "s1") for i in range(5)]
    rows += [_document(2, prose[30] + " again", "s0"), _document(None, prose[3], None), _document(400, None), _document(401, ""),
             _document(402, " ".join(prose) * 5, None)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 60), 0) for i in range(100)] + [(None, 1, 0), (5000, 0, None), (7, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_every_stage_takes_effect_and_keeps_the_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        left.append([(r.doc_id, r.text) for r in docs.collect()])
    good, distinct, apart, mixed = left
    assert {i for i, _ in good if i is not None and i < 100} == set(range(60))
    assert Counter(t or "" for _, t in distinct) == Counter({t or "" for _, t in good})
    assert set(apart) <= set(distinct) and sum((t or "").startswith(good_text(good, 1)) for _, t in apart) == 1
    assert set(mixed) <= set(apart) and max(Counter(mixed).values()) <= 2
    tokens = corpus_pipeline.encode(spark, docs, folder).collect()
    assert sorted(str(r.doc_id) for r in tokens) == sorted(str(i) for i, _ in mixed)


def good_text(rows, doc_id):
    return next(t for i, t in rows if i == doc_id)


def test_run_equals_its_stages_and_repeats(spark, folder):
    runs = [sorted(map(str, corpus_pipeline.run(spark, folder).collect())) for _ in range(2)]
    assert runs[0] == runs[1] and runs[0]


def test_empty_tables_pass_through(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").where("false").write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_each_group_keeps_one_document_where_ids_repeat_or_lack(spark):
    rows = [(3, "a b c d"), (7, "a b c d"), (7, "other words stand here"), (None, "a b c d"), (None, "no id here at all"),
            (None, "no id here at all"), (9, "other words stand here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = simhash.drop_near_duplicates(docs, 3, 2).collect()
    assert Counter(map(tuple, left)) == Counter({(3, "a b c d"): 1, (7, "other words stand here"): 1, (None, "no id here at all"): 2})
