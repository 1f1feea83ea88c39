"""Find personal data: by fixed patterns, and by the words that usually stand before it.

E-mail addresses, IP addresses, card numbers and phone numbers have a form
that can be checked.  What people write before them ("reach me at", "card
no.") is learned from these sure finds and then reveals identifiers of other
forms.  A lead-in is trusted when nearly everything that follows it is known
to be of one kind; what it reveals counts as known in the next round.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from xxhash import xxh64_intdigest

from clickflow.config import ensure_checkpoint_dir
from clickflow.llm.textblock import text_blocks

KINDS = ["email", "ip", "card", "phone"]
#: Runs that cannot start a find are passed over whole, so that long texts cost no more per character.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
IP = re.compile(r"[0-9]++(\.[0-9]++\.[0-9]++\.[0-9]++)?")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: A word with a digit, which may be an identifier of any form.
NUMBERED = re.compile(r"[0-9][^\s]*+")
SPACES = re.compile(r"\s")
#: Lengths and digits of identifiers that lead-ins may reveal.
LENGTHS, LEAST_DIGITS = (5, 40), 4
#: Lead-ins are one or two words within this many characters.
LEAD_CHARS = 40

SPAN = "struct<start:int,kind:int,end:int>"
FOUND = (f"base array<{SPAN}>, "
         "candidates array<struct<start:int,end:int,name:long,kind:int,not_kind:int,leads:array<string>>>")


def _passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(v * 2 - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def fixed_patterns(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Finds by fixed patterns as (start, kind, end), and look-alikes that fail the check of their kind."""
    found, failed = [], []
    if "@" in text:
        found += [(m.start(), 0, m.end()) for m in EMAIL.finditer(text) if m[1]]
    if "." in text:
        for m in IP.finditer(text):
            if m[1]:
                fits = all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in m[0].split("."))
                (found if fits else failed).append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19:
                (found if _passes_luhn(digits) else failed).append((m.start(), 2, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            (found if 10 <= sum(map(str.isdecimal, m[0])) <= 15 else failed).append((m.start(), 3, m.end()))
    return sorted(found), failed


def _leads(text: str, start: int) -> list[str]:
    """The last word before ``start`` and the last two, in lower case and without marks around them."""
    before = text[max(0, start - LEAD_CHARS):start].rsplit("\n", 1)[-1].lower().split()
    words = [w.strip("\"'.,;:!?()[]{}<>=*#&%$|-") for w in before[-2:]]
    words = [w for w in words if any(map(str.isalpha, w))]
    return [" ".join(words[-k:]) for k in range(1, len(words) + 1)]


def _candidates(text: str, found: list, failed: list) -> list[tuple]:
    """Everything that may be an identifier: sure finds, and other words with enough digits."""
    rows = [(s, e, text[s:e], kind, None) for s, kind, e in found]
    taken = sorted((s, e) for s, _, e in found)
    not_kinds = {s: kind for s, kind, _ in failed}
    spaced, at = None, 0
    for m in NUMBERED.finditer(text):
        spaced = spaced or SPACES.sub(" ", text)
        start = spaced.rfind(" ", 0, m.start()) + 1
        word = text[start:m.end()] if m.end() - start <= 2 * LENGTHS[1] else ""
        bare = word.strip("\"'.,;:!?()[]{}<>=*#&%$|")
        start += word.find(bare)
        end = start + len(bare)
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if (LENGTHS[0] <= len(bare) <= LENGTHS[1] and sum(map(str.isdecimal, bare)) >= LEAST_DIGITS
                and not (at < len(taken) and taken[at][0] < end)):
            rows.append((start, end, bare, None, not_kinds.get(start)))
    return [(*row, _leads(text, row[0])) for row in rows]


def _scan(docs: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """The kept columns, and what one pass over the texts finds."""
    kept = docs.select(*keep, F.col(text).alias("_text")).schema.fields[:-1]
    schema = docs.select(*keep).schema
    for field in docs.sparkSession.createDataFrame([], FOUND).schema:
        schema = schema.add(field)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
        candidate = pa.list_(pa.struct([
            ("start", pa.int32()), ("end", pa.int32()), ("name", pa.int64()), ("kind", pa.int32()),
            ("not_kind", pa.int32()), ("leads", pa.list_(pa.string()))]))
        for batch, texts in text_blocks(batches, "_text"):
            base, others = [], []
            for found_in in texts:
                found, failed = fixed_patterns(found_in or "")
                base.append([dict(zip(("start", "kind", "end"), f)) for f in found])
                others.append([
                    {"start": s, "end": e, "name": xxh64_intdigest(name.lower()) - 2**63, "kind": kind,
                     "not_kind": not_kind, "leads": leads}
                    for s, e, name, kind, not_kind, leads in _candidates(found_in or "", found, failed) if leads])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), pa.array(base, span), pa.array(others, candidate)],
                schema.names)

    return docs.select(*keep, F.col(text).alias("_text")).mapInArrow(scan, schema)


def trusted_leads(candidates: DataFrame, least_known: int = 5, trust: float = 0.8, rounds: int = 3) -> DataFrame:
    """``lead``, ``kind`` and ``trust`` for the lead-ins that tell the kind of what follows.

    ``candidates`` holds one row per find: its name (``name``), its ``kind``
    if known, a kind whose check it fails (``not_kind``) and its ``leads``.
    A lead-in's trust in a kind is the summed certainty of the distinct names
    that follow it over their number plus one.  It needs ``least_known``
    names of that kind.  Names take the best trust among their lead-ins.
    """
    links = (
        candidates.select("name", "kind", "not_kind", F.explode("leads").alias("lead"))
        .groupBy("lead", "name").agg(F.max("kind").alias("kind"), F.max("not_kind").alias("not_kind")).checkpoint()
    )
    followers = links.groupBy("lead").agg(F.count("*").alias("names"))
    known = links.where("kind IS NOT NULL").groupBy("name").agg(
        F.max("kind").alias("as_kind"), F.lit(1.0).alias("certainty")).checkpoint()
    leads, count = None, -1
    for _ in range(rounds):
        leads = (
            links.join(known, "name").groupBy("lead", F.col("as_kind").alias("kind"))
            .agg(F.sum("certainty").alias("sum"), F.count("*").alias("known")).where(F.col("known") >= least_known)
            .join(followers, "lead").withColumn("trust", F.col("sum") / (F.col("names") + 1))
            .where(F.col("trust") >= trust).select("lead", "kind", "trust").checkpoint()
        )
        now = leads.count()
        if now == count or now == 0:
            break
        count = now
        revealed = _revealed(links.where("kind IS NULL"), leads).groupBy("name").agg(
            F.max(F.struct("trust", "as_kind")).alias("best")).select(
            "name", F.col("best.as_kind").alias("as_kind"), F.col("best.trust").alias("certainty"))
        known = known.where("certainty = 1").union(revealed.join(known.where("certainty = 1"), "name", "left_anti")).checkpoint()
    return leads


def _revealed(candidates: DataFrame, leads: DataFrame) -> DataFrame:
    """The unknown candidates whose lead-in tells a kind that they do not fail."""
    told = leads.select("lead", F.col("kind").alias("as_kind"), "trust")
    return candidates.join(told, "lead").where(~F.col("not_kind").eqNullSafe(F.col("as_kind")))


def find_private_data(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), least_known: int = 5,
                      trust: float = 0.8) -> DataFrame:
    """The columns ``keep`` of every row, with ``base`` and ``spans``: arrays of (start, kind, end).

    ``base`` holds the finds of the fixed patterns, ``spans`` also those that
    lead-ins reveal.  Positions are code points, ends are exclusive, and
    ``kind`` is an index into ``KINDS``.  NULL and empty texts have no spans;
    repeated rows are searched one by one, and columns that are not kept may
    have any name.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    found = _scan(docs, text, list(keep)).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    candidates = found.select("_row", F.inline("candidates"))
    leads = trusted_leads(candidates, least_known, trust)
    open_candidates = candidates.where("kind IS NULL").withColumn("lead", F.explode("leads"))
    added = (
        _revealed(open_candidates, leads)
        .groupBy("_row", "start", "end").agg(F.max(F.struct("trust", "as_kind")).alias("best"))
        .groupBy("_row").agg(F.collect_list(F.struct("start", F.col("best.as_kind").alias("kind"), "end")).alias("added"))
    )
    spans = F.when(F.col("added").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "added")))
    return found.join(added, "_row", "left").select(*keep, "base", spans.alias("spans"))


def span_text(spans: str) -> Column:
    """The spans of a column as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")
