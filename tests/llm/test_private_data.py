"""Personal data: fixed patterns against plain ones, and lead-ins.  All texts and data are made up for the tests."""

from __future__ import annotations

import hashlib
import re

import numpy as np

from clickflow.llm.over_tables import private_data_spans
from clickflow.llm.private_data import KINDS, find_private_data, fixed_patterns

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _holds(kind, found):
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def _expected(text):
    return sorted((m.start(), k, m.end()) for k, kind in enumerate(KINDS)
                  for m in re.finditer(PLAIN[kind], text) if _holds(kind, m.group()))


def test_fixed_patterns_match_the_plain_ones():
    random = np.random.default_rng(1)
    parts = ["a", "b.c", "@", "@x.yz", ".", "..", "1", "255", "256", "007", "+", "+1 ", "-", " ", "(", ")", "é", "_", "%",
             "4111 1111 1111 1111", "4111-1111-1111-1112", "10.0.0.1", "555-0100", "\n", "٣", "123456789"]
    texts = ["".join(random.choice(parts, random.integers(1, 25))) for _ in range(8000)]
    texts += ["a" * 200_000, "1" * 200_000, "300." * 50_000, "a@" * 50_000, "+1" + " (" * 50_000, "9" * 5000 + ".1.1.1"]
    found = 0
    for text in texts[:-6]:
        assert fixed_patterns(text)[0] == _expected(text), text
        found += len(_expected(text))
    assert found > 1000
    assert [fixed_patterns(t)[0] for t in texts[-6:]] == [[]] * 6


def test_lead_ins_reveal_identifiers_of_other_forms(spark):
    rows = [(i, f"Some words. Reach me at user{i}@mail.example thanks") for i in range(20)]
    rows += [(100, "hello, reach me at: user55[at]mail9921 now"), (101, "the year 20215 and 99121 more"),
             (102, None), (103, ""), (None, "reach me at u7712-x"), (102, None)]
    rows += [(200 + i, f"the 10.0.{i}.7 or the {i}12345") for i in range(20)]
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows], "doc_id long, text string, base string, kind string")
    got = find_private_data(docs).collect()
    assert len(got) == len(rows)
    by_id = {r["doc_id"]: r for r in got}
    texts = dict(rows)
    told = lambda i: [(KINDS[s["kind"]], texts[i][s["start"]:s["end"]]) for s in by_id[i]["spans"]]
    assert told(100) == [("email", "user55[at]mail9921")] and by_id[100]["base"] == []
    assert told(None) == [("email", "u7712-x")]
    assert told(3) == [("email", "user3@mail.example")]
    assert [by_id[i]["spans"] for i in (101, 102, 103)] == [[], [], []]
    assert all(told(200 + i) == [("ip", f"10.0.{i}.7")] for i in range(20))
    assert find_private_data(docs.limit(0)).count() == 0


def test_numbers_that_fail_a_check_stay_out(spark):
    good = [f"card number {n}" for n in ("4111111111111111", "5500000000000004", "340000000000009", "30000000000004",
                                         "6011000000000004", "3088000000000009", "4012888888881881")]
    docs = spark.createDataFrame(enumerate([*good, "card number 4111111111111112"]), "doc_id long, text string")
    got = {r["doc_id"]: len(r["spans"]) for r in find_private_data(docs, trust=0.7).collect()}
    assert got == {**{i: 1 for i in range(len(good))}, len(good): 0}


def test_counts_and_digests_over_a_table(spark, tmp_path):
    texts = ["a1@b.example 10.0.0.1 +1 (555) 010-0199, 4111 1111 1111 1111 and c@d.example", "none", None]
    spark.createDataFrame(enumerate(texts), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in private_data_spans(spark, str(tmp_path)).collect():
        want = _expected(texts[row["doc_id"]] or "")
        spans = ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in want)
        assert row["spans"] == spans and row["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in KINDS] == [sum(k == i for _, k, _ in want) for i in range(4)]
