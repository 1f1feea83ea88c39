"""Cross-entropy difference: is a text more like a target collection than like the whole corpus?

Two models of words and word pairs, one of the target texts and one of all
texts, share their vocabulary, order and smoothing.  The corpus model's loss is
the one to expect of a corpus sample of the target's size, so neither model
gains from having seen more.
A text's score is the mean difference of the two models' losses per word.
Many word pairs occur in one text only, so a text's own words are taken out
of both models before it is scored; otherwise every target text would score
high for being known.

The table of words and pairs grows with the corpus.  It is therefore never
sent to every task.  Texts are dealt into parts and hashes into ranges.  Each
part sends its own counts to the ranges, packed and in ascending order of the
hashes, and gets the sums over all parts back in the same order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from clickflow.llm.textblock import TextBlock, block_ranges, distinct, mix, sequence_hashes, text_blocks

#: Added to every word's count.
SMOOTHING = 0.1
#: How many sightings of the word before weigh as much as the word's frequency anywhere.
BACKOFF = 5.0
#: Characters of the texts that are scored together.
PART_CHARS = 8_000_000
#: Words and pairs in one range of hashes, at most about.
RANGE_GRAMS = 4_000_000

#: First and last characters that are words of their own: punctuation, and scripts written without spaces.
_ALONE = ((0x21, 0x26), (0x28, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E), (0xE00, 0xEFF), (0x1000, 0x109F),
          (0x1780, 0x17FF), (0x2E80, 0xA4CF), (0xF900, 0xFAFF), (0xFF00, 0xFFEF), (0x20000, 0x3FFFF))
_ALONE_EDGES = np.array([edge for first, last in _ALONE for edge in (first, last + 1)], np.uint32)


def _words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """For every word, its text and its hash, an even number.  Upper-case A to Z count as lower case."""
    block = TextBlock(texts, fold_case=True)
    alone = np.searchsorted(_ALONE_EDGES, block.codes, side="right") % 2 == 1
    # A run of characters other than blanks is cut before and after each of those.
    run = np.zeros(len(alone) + 1, np.int8)
    run[block.word_starts], run[block.word_ends] = 1, -1
    cut = run != 0
    cut[:-1] |= alone
    cut[1:] |= alone
    edges = np.flatnonzero(cut)
    is_word = np.cumsum(run, dtype=np.int8)[edges[:-1]] == 1
    starts, ends = edges[:-1][is_word], edges[1:][is_word]
    return block.text_of(starts), block.span_hashes(starts, ends) & ~np.uint64(1)


def _pairs(text: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of the words that follow another one in their text, and each pair's hash, an odd number."""
    second = np.flatnonzero(text[1:] == text[:-1]) + 1
    return second, sequence_hashes(words, second - 1, 2) | np.uint64(1)


def _grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text and the hash of every word and then of every pair, and the places of the pairs' second words."""
    text, words = _words(texts)
    second, pairs = _pairs(text, words)
    return np.concatenate((text, text[second])), np.concatenate((words, pairs)), second


def _counted(grams: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes in ascending order, and how often each occurs."""
    grams = np.sort(np.concatenate([np.zeros(0, np.uint64), *grams]))
    new = np.ones(len(grams), bool)
    new[1:] = grams[1:] != grams[:-1]
    first = np.flatnonzero(new)
    return grams[first], np.diff(np.append(first, len(grams)))


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, texts in text_blocks(batches):
        yield pa.RecordBatch.from_arrays([pa.array(distinct(_words(texts)[1]).view(np.int64))], ["word"])


def _text_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_blocks(batches):
        sizes = np.bincount(_words(texts)[0], minlength=len(texts))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes)], ["doc_id", "n_words"])


def _pack(values: np.ndarray) -> bytes:
    """64-bit numbers as bytes, all first bytes first: the high ones are mostly 0 and compress well."""
    return values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _by_range(part: int, ranges: int, grams: np.ndarray, corpus: np.ndarray, target: np.ndarray) -> pa.Table:
    """One row for each range that holds some of the ascending ``grams``."""
    bounds = np.array([(k << 64) // ranges for k in range(1, ranges)], np.uint64)
    edges = np.concatenate(([0], np.searchsorted(grams, bounds), [len(grams)]))
    held = np.flatnonzero(np.diff(edges))
    cuts = [slice(edges[k], edges[k + 1]) for k in held]
    return pa.table({
        "range": pa.array(held, pa.int64()), "part": pa.array([part] * len(held), pa.int64()),
        "grams": pa.array([_pack(np.diff(grams[c], prepend=np.uint64(0))) for c in cuts], pa.binary()),
        "corpus": pa.array([_pack(corpus[c]) for c in cuts], pa.binary()),
        "target": pa.array([_pack(target[c]) for c in cuts], pa.binary())})


def _sums(sent: pa.Table) -> pa.Table:
    """The rows of one range, with each part's own counts replaced by the sums over all parts."""
    grams = [np.cumsum(_unpack(g.as_py()), dtype=np.uint64) for g in sent["grams"]]
    edges = np.cumsum([0, *map(len, grams)])
    found, place = np.unique(np.concatenate(grams), return_inverse=True)
    sums = {}
    for name in ("corpus", "target"):
        total = np.bincount(place, np.concatenate([_unpack(c.as_py()) for c in sent[name]]), len(found))
        sums[name] = pa.array([_pack(total[place[a:b]]) for a, b in zip(edges[:-1], edges[1:])], pa.binary())
    return pa.table({"part": sent["part"], "range": sent["range"], **sums})


def _expected_log(times: np.ndarray, share: np.ndarray, added: np.ndarray | float) -> np.ndarray:
    """About the mean of log(n + added), when each of ``times`` sightings counts towards n with chance ``share``."""
    unseen = (1 - share) ** times
    seen = times * share / np.where(unseen < 1, 1 - unseen, 1)
    return unseen * np.log(added) + (1 - unseen) * np.log(seen + added)


def score_texts(docs: DataFrame, target: DataFrame, smoothing: float = SMOOTHING, backoff: float = BACKOFF) -> DataFrame:
    """``docs`` with ``n_words_scored`` and ``score``, above 0 for texts that are more like ``target``.

    ``target`` holds the ``doc_id`` of some of the texts.  (Texts from
    elsewhere can be a target too, when they are added to ``docs``.)  A text
    without words scores 0, and so does every text when the target has no
    other.  Input columns of these names are replaced.
    """
    docs = docs.drop("n_words_scored", "score", "_part", "_key")
    ids = target.select("doc_id").where("doc_id IS NOT NULL").distinct()
    # An estimate will do here: the vocabulary's size enters both models alike.
    vocabulary = docs.select("text").mapInArrow(_distinct_words, "word long").agg(F.approx_count_distinct("word", 0.01)).first()[0]
    sizes = docs.select("doc_id", "text").mapInArrow(
        _text_sizes, StructType([docs.schema["doc_id"], *StructType.fromDDL("n_words long").fields]))
    corpus_words, target_words = (n or 0 for n in sizes.join(ids.withColumn("_wanted", F.lit(1)), "doc_id", "left").agg(
        F.sum("n_words"), F.sum(F.col("n_words") * F.col("_wanted"))).first())
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    ranges = 1 + 2 * corpus_words // RANGE_GRAMS
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    placed = docs.withColumn("_key", F.when(F.col("doc_id").isNotNull(), key)).withColumn(
        "_part", F.pmod(key, F.lit(1 + size // PART_CHARS)))
    marks = ids.select(F.xxhash64("doc_id").alias("key")).select(
        F.pmod("key", F.lit(1 + size // PART_CHARS)).alias("part"), "key")

    def part_grams(part: pa.Table, marks: pa.Table) -> pa.Table:
        if not len(part):
            return _by_range(0, 1, *[np.zeros(0, np.uint64)] * 3)
        texts, wanted = part["text"].to_pylist(), pc.is_in(part["_key"], marks["key"]).to_numpy()
        held, held_wanted = [], []
        for a, b in block_ranges(texts):
            text_of, grams, _ = _grams(texts[a:b])
            held.append(grams)
            held_wanted.append(grams[wanted[a:b][text_of]])
        grams, times = _counted(held)
        some, some_times = _counted(held_wanted)
        in_target = np.zeros(len(grams), np.int64)
        in_target[np.searchsorted(grams, some)] = some_times
        return _by_range(part["_part"][0].as_py(), ranges, grams, times, in_target)

    def gains(n: int, block: tuple[np.ndarray, ...], wanted: np.ndarray, table: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
        """The number of words of each of ``n`` texts, and the sum of their loss differences."""
        text_of, grams, second = block
        text = text_of[:len(grams) - len(second)]
        _, place, times = np.unique(grams ^ mix(text_of + 1), return_inverse=True, return_counts=True)
        own = times[place]
        gram, in_corpus, in_target = table
        at = np.searchsorted(gram, grams)
        n_words = np.bincount(text, minlength=n)
        others = target_words - n_words * wanted
        share = np.minimum(others / np.maximum(corpus_words - n_words, 1), 1)

        def log_chance(times: np.ndarray, share: np.ndarray) -> np.ndarray:
            chance = _expected_log(times[:len(text)], share[text], smoothing) - np.log(others[text] + smoothing * vocabulary)
            before = times[second - 1] * share[text[second]]
            chance[second] = _expected_log(
                times[len(text):], share[text[second]], backoff * np.exp(chance[second])) - np.log(before + backoff)
            return chance

        gain = log_chance(in_target[at] - own * wanted[text_of], np.ones(n)) - log_chance(in_corpus[at] - own, share)
        return n_words, np.bincount(text, gain, n)

    def score(part: pa.Table, answers: pa.Table) -> pa.Table:
        is_sum = answers["corpus"].is_valid()
        wanted = pc.is_in(part["_key"], answers.filter(pc.invert(is_sum))["range"]).to_numpy()
        part = part.drop_columns(["_part", "_key"])
        texts = part["text"].to_pylist()
        blocks = [(a, b, _grams(texts[a:b])) for a, b in block_ranges(texts)]
        sums = answers.filter(is_sum).sort_by("range")
        table = distinct(np.concatenate([np.zeros(0, np.uint64), *(distinct(block[1]) for _, _, block in blocks)])), *(
            np.concatenate([np.zeros(0), *(_unpack(c.as_py()) for c in sums[name])]) for name in ("corpus", "target"))
        found = [gains(b - a, block, wanted[a:b], table) for a, b, block in blocks]
        counts = np.concatenate([np.zeros(0, np.int64), *(n for n, _ in found)])
        totals = np.concatenate([np.zeros(0), *(total for _, total in found)])
        return part.append_column("n_words_scored", pa.array(counts)).append_column(
            "score", pa.array(totals / np.maximum(counts, 1)))

    sent = placed.groupBy("_part").cogroup(marks.groupBy("part")).applyInArrow(
        part_grams, "range long, part long, grams binary, corpus binary, target binary")
    sums = sent.groupBy("range").applyInArrow(_sums, "part long, range long, corpus binary, target binary")
    none = F.lit(None).cast("binary")
    answers = sums.union(marks.select("part", "key", none, none))
    schema = StructType([*docs.schema.fields, *StructType.fromDDL("n_words_scored long, score double").fields])
    return placed.groupBy("_part").cogroup(answers.groupBy("part")).applyInArrow(score, schema)
