"""Text operators against plain-Python versions.  All texts are made up for the tests."""

from __future__ import annotations

import os
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from clickflow.functions import joins
from clickflow.llm import language_id, mixing, near_duplicates, pieces, quality_rules
from clickflow.llm.over_tables import PIECE_MODEL, piece_model

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " ", "\n\n", "a", "Ein kurzer Text.", "x" * 300, "　 wide space", "😀 ß 字 \x00 \\ </s> ▁▁ a  b", "1 2 3 ½"]
COLUMNS = "doc_id long, text string, source string, score string, target string"


def _docs(spark, texts, source="s"):
    rows = [(i, t, source if i % 3 else None, "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


def _near_copies(seed=1):
    random = np.random.default_rng(seed)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(12):
        base = list(random.choice(words, random.integers(3, 90)))
        texts.append(" ".join(base))
        for _ in range(random.integers(0, 5)):
            copy = list(base)
            for at in random.integers(0, len(copy), random.integers(0, 4)):
                copy[at] = random.choice(words)
            texts.append("  ".join(copy).upper() if random.random() < 0.3 else " ".join(copy))
    return texts + texts[:3]


def test_pieces_match_the_library_and_come_back(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    random = np.random.default_rng(3)
    parts = ["a", "th", "ing", " ", "   ", "\n", "é", "字", "▁", "😀", "\t", "aaaa", ".", "\x00", "The", "'s"]
    texts = ODD + ["".join(random.choice(parts, random.integers(1, 40))) for _ in range(400)]
    tokens = pieces.encode_texts(_docs(spark, texts), piece_model())
    rows = {r["doc_id"]: r for r in pieces.decode_ids(tokens, piece_model()).collect()}
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_eos=True)
        assert rows[i]["token_ids"] == want
        assert rows[i]["decoded"] == library.decode(want)


def test_word_probability_sums_all_segmentations():
    vocabulary = piece_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    table = np.random.default_rng(5).random((library.vocab_size(), 2)) / 100

    def total(word, at=0):
        if at == len(word):
            return np.ones(2)
        found = np.zeros(2)
        for end in range(at + 1, len(word) + 1):
            piece = library.piece_to_id(word[at:end])
            if piece != library.unk_id() or end == at + 1:
                found += table[piece] * total(word, end)
        return found

    words = ["the", "a", "straße", "ⱥⱥb", "segmentation"]
    got = language_id.word_log_probabilities(words, vocabulary, table)
    assert np.allclose(got, np.log([total("▁" + w) for w in words]))


def test_long_words_of_unknown_letters_keep_a_valid_score(spark):
    """The letters are made up of characters outside the vocabulary; the counts are those of a huge corpus."""
    vocabulary = piece_model()
    size = sentencepiece.SentencePieceProcessor(model_proto=vocabulary).vocab_size()
    table = np.full((size, 2), 0.5)
    table[300] = [1e12, 3e12]
    model = language_id.LanguageModel(["xx", "yy"], table / table.sum(axis=0), vocabulary)
    got = language_id.identify_languages(_docs(spark, ["ⱥ" * 40, "𐐨" * 2000, "a" * 3000]), model).collect()
    assert all(0.5 <= r["score"] <= 1 for r in got)


def test_letters_outside_the_vocabulary_speak_for_their_language(spark):
    rows = [("ⱥⱥⱥ ⱥⱥ the", "xx")] * 50 + [("the house", "yy")]  # made up for the test; yy has far less text
    model = language_id.train_languages(spark.createDataFrame(rows, "text string, lang string"), piece_model())
    assert language_id.identify_languages(_docs(spark, ["ⱥⱥ"]), model).first()["lang_pred"] == "xx"


def test_signs_such_as_fractions_are_no_letters():
    assert language_id.letter_words("Ab½c ①d² e3f_g ½") == ["ab", "c", "d", "e", "f", "g"]


def test_languages_are_told_apart_on_unseen_texts(spark):
    words = {"xx": ["the", "house", "and", "this", "with"], "yy": ["das", "haus", "und", "dieses", "mit"]}
    random = np.random.default_rng(2)
    rows = [(i, " ".join(random.choice(words[lang], 6)), lang) for i in range(60) for lang in words]
    docs = spark.createDataFrame([*rows, (99, None, "xx"), (98, "und", None)], "doc_id long, text string, lang string")
    model = language_id.train_languages(docs, piece_model())
    unseen = _docs(spark, ["This house with the", "Dieses Haus und", *ODD])
    got = {r["doc_id"]: r for r in language_id.identify_languages(unseen, model).collect()}
    assert [got[0]["lang_pred"], got[1]["lang_pred"]] == ["xx", "yy"]
    assert all(got[i]["lang_pred"] == "und" and got[i]["score"] == 0 for i in (2, 3, 4, 5, 11))
    assert all(0 <= r["score"] <= 1 for r in got.values())
    nothing = language_id.train_languages(docs.limit(0), piece_model())
    assert {r["lang_pred"] for r in language_id.identify_languages(unseen, nothing).collect()} == {"und"}


def _statistics(text):
    text = text or ""
    words = WORD.findall(text)
    lines, seen, repeated = text.split("\n"), set(), 0
    for line in lines:
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    return [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated, len(covered)]


def test_text_statistics_match_plain_counts():
    random = np.random.default_rng(4)
    texts = ODD + [" ".join(random.choice(["a", "b", "#c", "d\n", "\ne e\n"], random.integers(1, 120))) for _ in range(200)]
    got = np.column_stack(quality_rules.text_statistics(texts)).tolist()
    assert got == [_statistics(t) for t in texts]


def test_hosts_are_judged_by_all_their_documents(spark):
    good, bad = " ".join(f"word{i}" for i in range(30)), "short"
    rows = [(i, good, "fine") for i in range(40)] + [(100 + i, bad if i % 10 else good, "junk") for i in range(40)]
    rows += [(200, bad, "new"), (201, good, "new"), (202, good, None), (203, None, None)]
    got = {r["doc_id"]: r for r in quality_rules.judge_documents(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert len(got) == len(rows)
    assert all(got[i]["kept"] for i in range(40)) and got[202]["kept"] and got[201]["kept"]
    assert not got[100]["base_failed"] and got[100]["host_rejected"] and not got[100]["kept"]
    assert not got[200]["kept"] and not got[203]["kept"]


def _components(texts):
    sets = []
    for text in texts:
        words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


@pytest.mark.parametrize("seed", [1, 2])
def test_near_duplicate_groups_match_all_pairs(spark, seed):
    texts = ODD + _near_copies(seed)
    got = near_duplicates.near_duplicates(_docs(spark, texts)).collect()
    want = _components(texts)
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got) == want
    kept = near_duplicates.drop_near_duplicates(_docs(spark, texts)).collect()
    assert sorted(r["doc_id"] for r in kept) == sorted({g for _, _, g in want})


def test_large_groups_of_long_texts_match_all_pairs(spark):
    random = np.random.default_rng(11)
    words = [f"w{i}" for i in range(3000)]
    texts = []
    for length, copies in ((560, 24), (1060, 6)):  # made-up texts that differ by up to a third
        base = list(random.choice(words, length))
        for i in range(copies):
            copy = list(base[: length - int(random.integers(0, length // 5))])
            for at in random.integers(0, len(copy), i * length // 500):
                copy[at] = random.choice(words)
            texts.append(" ".join(copy))
    want = _components(texts)
    got = near_duplicates.near_duplicates(_docs(spark, texts)).collect()
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got) == want
    kept = near_duplicates.drop_near_duplicates(_docs(spark, texts)).collect()
    assert sorted(r["doc_id"] for r in kept) == sorted({g for _, _, g in want})


def test_unrelated_long_texts_are_ruled_out_by_their_signatures(spark):
    random = np.random.default_rng(12)
    texts = [" ".join(random.choice([f"w{i}" for i in range(500)], 2000 + 60 * i)) for i in range(6)]
    texts.append(texts[0] + " and a few more words")
    rows = zip(*[c.tolist() if isinstance(c, np.ndarray) else c.to_pylist() for c in near_duplicates._describe(texts)])
    nodes = spark.createDataFrame(list(rows), "size long, node long, signature array<long>, long_signature array<long>")
    ids = [r["node"] for r in nodes.collect()]
    pairs = spark.createDataFrame([(a, b) for i, a in enumerate(ids) for b in ids[i + 1:]], "a long, b long")
    left = near_duplicates._plausible(pairs, nodes, 75).collect()
    assert [tuple(r) for r in left] == [(ids[0], ids[-1])]


def test_no_documents_give_no_groups(spark):
    assert near_duplicates.near_duplicates(_docs(spark, ["x"]).limit(0)).count() == 0


def test_mix_reaches_its_targets_and_repeats(spark):
    random = np.random.default_rng(6)
    rows = [(i, " ".join(["w"] * int(random.integers(0, 30))), ["a", "b", None][min(i % 5, 2)]) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weigh = lambda sources: dict(zip(sources, (3, 1, 2)))
    run = lambda df: sorted(tuple(r) for r in mixing.mix_sources(df, weigh, 1.5, 2.0).select(
        "doc_id", "source_size", "target", "size", "copies", "source").collect())
    got = run(docs)
    assert got == run(docs.repartition(5)) and len(got) == 600
    for source in ("a", "b", None):
        own = [r for r in got if r[5] == source]
        assert own[0][1] == sum(r[3] for r in own)
        assert abs(sum(r[3] * r[4] for r in own) - own[0][2]) <= 15
        assert max(r[4] for r in own) <= 2
    assert mixing.mix_sources(docs.limit(0), weigh).count() == 0


def test_full_sources_pass_their_excess_on():
    got = mixing.share_targets({"a": 10, "b": 100, None: 0}, {"a": 3, "b": 1, None: 2}, 110, 2.0)
    assert got == {"a": 20.0, "b": 90.0, None: 0.0}


def test_dropping_near_duplicates_keeps_one_of_repeated_rows(spark):
    long = " ".join(f"w{i}" for i in range(40))  # made up for the test
    rows = [(1, long), (1, long), (2, long + " more"), (3, None), (3, None), (4, "other words entirely"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = near_duplicates.drop_near_duplicates(docs).collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept) == [
        (0, "no id"), (1, long), (3, ""), (4, "other words entirely")]


@pytest.mark.parametrize("hash_bits", [128, 2**20])
def test_texts_of_large_tables_stay_where_they_are(spark, monkeypatch, hash_bits):
    """Also when most hashes share their bit with others."""
    monkeypatch.setattr(near_duplicates, "MOST_ROWS", 0)
    monkeypatch.setattr(joins, "HASH_BITS", hash_bits)
    monkeypatch.setattr(joins, "ROW_WORDS", 1 if hash_bits == 128 else 2**10)
    texts = ODD + _near_copies(3)
    docs = _docs(spark, texts)
    kept = near_duplicates.drop_near_duplicates(docs.union(docs.where("doc_id % 4 = 0")))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({g for _, _, g in _components(texts)})
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftSemi") == 4  # two for each half of the union


def test_long_texts_reach_python_in_short_batches(spark):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    docs = spark.range(0, 400, 1, 1).selectExpr("id AS doc_id", "repeat('made up ', 10000) AS text")
    assert quality_rules.base_rules(docs).where("n_words = 20000").count() == 400

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    assert max(r["size"] for r in docs.mapInArrow(sizes, "size long").collect()) < 5_000_000
