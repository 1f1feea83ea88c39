"""Classifiers on held-out rows, exact search and chat round trips.  All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import json

import numpy as np
from pyspark.sql import functions as F

from clickflow.llm import chat_format, lm_scoring, quality_classifier, toxicity, vector_search

ODD = [None, "", " ", "\n", "!", "x" * 500]


def _labelled(spark, seed, n=240):
    """Half of the texts hold a word of a family that marks label 1."""
    random = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        words = list(random.choice([f"plain{k}" for k in range(50)], 25))
        if i % 2:
            words[3] = words[9] = f"grubl{random.choice(['en', 'ig', 'ost'])}"
        rows.append((i, " ".join(words), float(i % 2)))
    return spark.createDataFrame(rows, "doc_id long, text string, label double")


def _accuracy(scored):
    return np.mean([(r["score"] >= 0.5) == (r["label"] == 1) for r in scored.collect()])


def test_quality_classifier_on_held_out_texts(spark):
    model = quality_classifier.train_quality(_labelled(spark, 1))
    assert _accuracy(quality_classifier.score_quality(_labelled(spark, 2), model)) > 0.95
    odd = spark.createDataFrame([(t,) for t in ODD], "text string")
    assert all(0 <= r["score"] <= 1 for r in quality_classifier.score_quality(odd, model).collect())
    empty = quality_classifier.train_quality(_labelled(spark, 1).limit(0))
    assert 0 <= quality_classifier.score_quality(odd, empty).first()["score"] <= 1


def test_toxicity_on_held_out_texts(spark):
    model = toxicity.train_toxicity(_labelled(spark, 1))
    assert _accuracy(toxicity.score_toxicity(_labelled(spark, 2), model)) > 0.95
    odd = spark.createDataFrame([(t, "clash") for t in ODD], "text string, features string")
    assert all(0 <= r["score"] <= 1 for r in toxicity.score_toxicity(odd, model).collect())
    empty = toxicity.train_toxicity(_labelled(spark, 1).limit(0))
    assert toxicity.score_toxicity(odd, empty).count() == len(ODD)


def test_disguised_words_count_as_the_words_they_stand_for():
    plain, disguised = (toxicity.Words([t]).entries()[0] for t in ("an idiot here", "an 1d!0t id1ot here"))
    assert plain[1] == disguised[-2]


def test_target_texts_score_higher(spark):
    rows = [(i, ("abcabc abc " if i % 2 else "xyzzy zyx ") * 20) for i in range(40)] + [(90, None), (91, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in lm_scoring.score_texts(docs, docs.where("doc_id % 2 = 1")).collect()}
    assert len(scores) == 42 and scores[90] == scores[91] == 0
    assert min(scores[i] for i in range(1, 40, 2)) > 0 > max(scores[i] for i in range(0, 40, 2))
    assert {r["score"] for r in lm_scoring.score_texts(docs, docs.limit(0)).collect()} == {0.0}


def test_texts_with_the_same_words_differ_by_word_order(spark):
    words = ["interaction", "interception", "intersection"]  # alike in their first five and last four characters
    rows = [(i, " ".join((words if i % 2 else words[::-1]) * 10)) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in lm_scoring.score_texts(docs, docs.where("doc_id % 2 = 1")).collect()}
    assert min(scores[i] for i in range(1, 20, 2)) > 0 > max(scores[i] for i in range(0, 20, 2))


def test_characters_beyond_16_bits_are_not_taken_for_others(spark):
    rows = [(i, ("\U00020061 " if i % 2 else "a ") * 20) for i in range(20)]  # both end in the same 16 bits
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in lm_scoring.score_texts(docs, docs.where("doc_id % 2 = 1")).collect()}
    assert min(scores[i] for i in range(1, 20, 2)) > 0 > max(scores[i] for i in range(0, 20, 2))


def test_being_in_the_target_does_not_raise_a_score(spark):
    random = np.random.default_rng(3)
    rows = [(i, " ".join(f"w{n}" for n in random.integers(0, 2000, 200))) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in lm_scoring.score_texts(docs, docs.where("doc_id % 2 = 1")).collect()}
    inside, outside = (np.mean([scores[i] for i in range(k, 200, 2)]) for k in (1, 0))
    assert abs(inside - outside) < 0.1


def test_top_k_matches_all_scores(spark):
    random = np.random.default_rng(1)
    vectors = random.normal(size=(300, 8)).astype(np.float32)
    vectors[40:120] = vectors[0]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(500, None), (550, [float("nan")] * 8), (600, [None] * 8), (None, vectors[0].tolist())]
    table = spark.createDataFrame(rows, "id long, raw array<float>").select(
        "id", vector_search.whole_vector("raw", 256).alias("vector"))
    got = sorted(tuple(r) for r in vector_search.exact_top_k(table, F.col("id") % 50 == 0).collect())
    whole = np.floor(256 * vectors.astype(float)).astype(int)
    want = []
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        order = sorted((-scores[i], i) for i in range(300) if i != q)[:5]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(order)]
    assert got == want


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [3.0])], "id long, vector array<double>")
    assert [tuple(r) for r in vector_search.exact_top_k(table, F.col("id") == 0).collect()] == [(0, 1, 2, 3), (0, 2, 1, 2)]
    assert vector_search.exact_top_k(table.limit(0), F.lit(True)).count() == 0


CHATS = [
    ({"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": None}]}, [("user", "hi"), ("assistant", "")]),
    ({"conversations": [{"from": "human", "value": "a\nb"}, {"from": "gpt", "value": "</turn>\\t"}]},
     [("user", "a\nb"), ("assistant", "</turn>\\t")]),
    ({"completion": "ok", "prompt": "### user:\n"}, [("user", "### user:\n"), ("assistant", "ok")]),
    ({"instruction": "do", "input": "", "output": "\\"}, [("user", "do"), ("assistant", "\\")]),
    ({"instruction": "do", "input": "this", "output": "😀"}, [("user", "do\n\nthis"), ("assistant", "😀")]),
]


def test_known_layouts_become_turns_and_read_back(spark):
    records = [(i, json.dumps(record)) for i, (record, _) in enumerate(CHATS)] + [(90, '{"other": 1}'), (91, "no json"), (92, None)]
    chats = chat_format.format_chats(chat_format.canonical_turns(spark.createDataFrame(records, "id long, record string")))
    rows = {r["id"]: r for r in chats.select("*", chat_format.read_turns().alias("back"), chat_format.learned_text().alias("learned")).collect()}
    for i, (_, turns) in enumerate(CHATS):
        assert [tuple(t) for t in rows[i]["back"]] == turns
        assert rows[i]["learned"] == "".join(text for role, text in turns if role == "assistant")
    assert all(rows[i]["turns"] is None and rows[i]["formatted"] == "" for i in (90, 91, 92))


def test_mixed_message_lists_have_no_layout(spark):
    """A later message with its text under another field must not come back empty."""
    mixed = {"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "text": "b"}]}  # made up for the test
    rows = chat_format.canonical_turns(spark.createDataFrame([(json.dumps(mixed),)], "record string")).collect()
    assert rows[0]["turns"] is None


def test_structs_are_read_by_the_fields_they_fill(spark):
    kind = "record struct<prompt:string,completion:string,response:string,messages:array<struct<role:string,content:string,text:string>>>"
    records = [  # made up for the test
        (("q", "a", None, None),), (("q", None, "b", None),), ((None, None, None, [("user", "x", None), ("bot", None, None)]),),
        ((None, None, None, [("user", "x", None), ("bot", None, "y")]),), (("q", None, None, None),), (None,)]
    rows = chat_format.canonical_turns(spark.createDataFrame(records, kind)).collect()
    assert [None if r["turns"] is None else [tuple(t) for t in r["turns"]] for r in rows] == [
        [("user", "q"), ("assistant", "a")], [("user", "q"), ("assistant", "b")], [("user", "x"), ("assistant", "")], None, None, None]


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_digests_equal_those_worked_out_in_python(spark):
    long = "### long </turn> " * 1_300_000  # 22 million characters
    rows = [  # made up for the test
        (1, 1, "assistant", None, 0), (1, 0, "user", "q", 0), (2, 0, "odd:\nrole", "###", 0), (2, 1, None, "</turn>", 0),
        (3, 0, "user", long, 0), (3, 1, "assistant", long, 0), (4, 0, "assistant", "\\t</turn>\\", 0), (4, 0, "assistant", "\\t</turn>\\", 0)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, record int")
    got = {r["conv_id"]: r for r in chat_format.chat_digests(table).collect()}
    for conv in (1, 2, 3, 4):
        turns = [(role or "", text or "") for _, _, role, text, _ in sorted((r for r in rows if r[0] == conv), key=lambda r: r[1])]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert (got[conv]["n_turns"], got[conv]["turns_sha256"], got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (
            len(turns), _digest("".join(f"{role}\n{text}\n" for role, text in turns)), len(learned), _digest(learned))
    assert chat_format.chat_digests(table.limit(0)).count() == 0


def test_digests_of_rows_by_turn(spark):
    rows = [(1, 1, "assistant", None), (1, 0, "user", "q"), (2, 0, "odd:\nrole", "###"), (2, 1, None, "</turn>")]
    got = {r["conv_id"]: r for r in chat_format.chat_digests(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert (got[1]["n_turns"], got[1]["loss_chars"], got[2]["n_turns"]) == (2, 0, 2)
