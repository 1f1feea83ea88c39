"""The corpus pipeline, stage by stage.  All texts are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from clickflow.llm.over_tables import piece_model
from clickflow.llm.pieces import decode_ids

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size long, score string"


def _rows():
    random = np.random.default_rng(9)
    words = {"xx": [f"the{c}house" for c in "abcdefghijklmnopqrstuvwxyz"], "yy": [f"das{c}große" for c in "abcdefghijklmnopqrstuvwxyz"]}
    texts = [(" ".join(random.choice(words[lang], 40)), lang) for _ in range(30) for lang in words]
    rows = [(i, t, lang if i % 7 else None, ["web", "books", None][i % 3]) for i, (t, lang) in enumerate(texts)]
    first = rows[0][1]
    rows += [(100, first + " end", "xx", "web"), (101, first, "xx", "books"), rows[1], rows[1]]
    rows += [(200, None, "xx", "web"), (201, "", None, None), (202, "12 34 --", "xx", "web"), (203, "too short", "xx", "web")]
    return [(*r, len(r[1] or ""), 5, "clash") for r in rows]


def test_each_stage_does_its_work(spark):
    docs = spark.createDataFrame(_rows(), COLUMNS)
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        before = docs.columns
        docs = stage(spark, docs, "").checkpoint()
        seen[name] = docs.collect()
        assert name == "token encoding" or docs.columns == before
    ids = {name: sorted(r["doc_id"] for r in rows) for name, rows in seen.items()}
    assert ids["language ID"] == sorted([*range(60), 1, 1, 100, 101, 203])
    assert all(r["lang"] == ("yy" if "das" in r["text"] else "xx") for r in seen["language ID"] if r["doc_id"] != 203)
    assert ids["quality rules"] == sorted([*range(60), 1, 1, 100, 101])
    assert ids["near duplicates"] == list(range(60))
    assert set(ids["source mixing"]) <= set(range(60)) and len(ids["source mixing"]) == pytest.approx(90, abs=2)
    texts = {r["doc_id"]: r["text"] for r in seen["near duplicates"]}
    for row in decode_ids(docs, piece_model()).collect():
        assert row["decoded"] == texts[row["doc_id"]]


def test_pipeline_over_a_table_and_over_none(spark, tmp_path):
    for name, rows in (("some", _rows()), ("none", [])):
        spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/{name}/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/some").count() == pytest.approx(90, abs=2)
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
