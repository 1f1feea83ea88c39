"""Mine collocations: phrases of two to four words that occur together more than apart.

The corpus is cut into shards that fit a task's memory.  A phrase that is
frequent overall must reach its share of the support in at least one shard, so
each shard is mined completely at its share, and the phrases that some shard
reports are then counted in the whole corpus.  Longer phrases are only looked
for where the phrases within them may be frequent.

What is frequent is told to all tasks as a bit table of fixed size.  Its
rare false hits cost time, never a result, as the last counts are exact.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from xxhash import xxh64_intdigest

from clickflow.config import ensure_checkpoint_dir
from clickflow.llm.textblock import TextBlock, mix, text_blocks

#: Phrases do not reach across these marks and line ends.
BREAKS = ".,;:!?\n\v\f\r"
WORD = re.compile(f"[^ \t{re.escape(BREAKS)}]+")
LONGEST = 4
#: Words of one shard; it takes about 100 bytes for each while it is mined.
SHARD_WORDS = 500_000
#: Distinct words that a task holds before it hands their counts on.
HELD_WORDS = 300_000
#: A bit table has 2**TABLE_POWER entries of 64 bits (16 MB).
TABLE_POWER = 21
NO_LANGUAGE = "und"

_is_break, _is_blank = np.zeros(128, bool), np.zeros(128, bool)
_is_break[[ord(c) for c in BREAKS]] = True
_is_blank[[ord(c) for c in BREAKS + " \t"]] = True


def _language_key(language: str) -> np.uint64:
    return np.uint64(xxh64_intdigest(language))


@dataclass
class Words:
    """The words of some texts in order: their keys, which differ by language, and the piece each is in."""

    keys: np.ndarray
    pieces: np.ndarray

    @classmethod
    def of(cls, texts: list[str | None], languages: list[str]) -> Words:
        block = TextBlock(texts, fold_case=True)
        codes = np.minimum(block.codes, 127)
        edges = np.flatnonzero(np.diff(np.concatenate(([True], _is_blank[codes])).astype(np.int8)))
        starts, ends = edges[0::2], edges[1::2]
        names = {name: _language_key(name) for name in set(languages)}
        languages = np.array([names[name] for name in languages], np.uint64)
        return cls(mix(block.span_hashes(starts, ends) ^ languages[block.text_of(starts)]),
                   np.cumsum(_is_break[codes])[starts])

    @classmethod
    def joined(cls, held: list[Words]) -> Words:
        return cls(np.concatenate([w.keys for w in held]), np.concatenate([w.pieces for w in held]))

    def between(self, start: int, end: int) -> Words:
        return Words(self.keys[start:end], self.pieces[start:end])

    def phrases(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The keys of the runs of ``length`` words that start at each word, and whether a piece holds them whole."""
        if length == 1:
            return self.keys, np.ones(len(self.keys), bool)
        runs = max(len(self.keys) - length + 1, 0)
        total = np.zeros(runs, np.uint64)
        for k in range(length):
            total = mix(total + np.uint64(length)) + self.keys[k:k + runs]
        return mix(total), self.pieces[:runs] == self.pieces[len(self.pieces) - runs:]


def _contains(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return (table[keys >> np.uint64(64 - TABLE_POWER)] >> (keys & np.uint64(63))) & np.uint64(1) == 1


def _bit_table(keys: DataFrame) -> np.ndarray:
    """A bit for each key; at most 2**TABLE_POWER rows reach the driver."""
    slots = keys.groupBy(F.shiftrightunsigned("key", 64 - TABLE_POWER).alias("slot")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(key & 63 AS INT))")).alias("bits")).toArrow()
    table = np.zeros(2**TABLE_POWER, np.uint64)
    table[slots["slot"].to_numpy()] = slots["bits"].to_numpy().view(np.uint64)
    return table


def _frequent_words(texts: DataFrame, support: int) -> DataFrame:
    """``lang``, ``word``, ``key`` and ``n`` of frequent words; a NULL word stands for all words of a language."""

    def emit(language: str, counts: Counter) -> pa.RecordBatch:
        words = list(counts)
        keys = mix(TextBlock(words).span_hashes(*_bounds(words)) ^ _language_key(language)).view(np.int64)
        values = np.fromiter(counts.values(), np.int64, len(words))
        return pa.RecordBatch.from_arrays([
            pa.array([language] * (len(words) + 1), pa.string()), pa.array([*words, None], pa.string()),
            pa.array(np.append(keys, 0)), pa.array(np.append(values, values.sum()))], ["lang", "word", "key", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = {}
        for batch, found in text_blocks(batches):
            for language, text in zip(batch.column("lang").to_pylist(), found):
                held.setdefault(language, Counter()).update(WORD.findall(text.encode().lower().decode()))
            for language in [name for name, counts in held.items() if len(counts) > HELD_WORDS]:
                yield emit(language, held.pop(language))
        for language, counts in held.items():
            yield emit(language, counts)

    return (texts.mapInArrow(count, "lang string, word string, key long, n long")
            .groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= support) | F.col("word").isNull()).checkpoint())


def _bounds(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Where words begin and end when they are laid out one after the other, one character apart."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    return ends - sizes, ends


def _shards(batches: Iterator[pa.RecordBatch], shard_words: int) -> Iterator[tuple[Words, int]]:
    """The words of a task's texts in shards, and how many of them begin the shard's phrases.

    That is ``shard_words`` at most, even if one text is longer; the words
    after them only end phrases.
    """
    held, size, piece = [], 0, 0
    for batch, texts in text_blocks(batches):
        words = Words.of(texts, batch.column("lang").to_pylist())
        words.pieces += piece
        piece = words.pieces[-1] + 1 if len(words.pieces) else piece
        held.append(words)
        size += len(words.keys)
        if size >= shard_words + LONGEST:
            words = Words.joined(held)
            while size >= shard_words + LONGEST:
                yield words.between(0, shard_words + LONGEST), shard_words
                words = words.between(shard_words, size)
                size -= shard_words
            held = [words]
    while size > 0:
        words = Words.joined(held)
        yield words, min(size, shard_words)
        held = [words.between(shard_words, size)]
        size -= shard_words


def _locally_frequent(texts: DataFrame, length: int, parts: np.ndarray,
                      support: int, total: int, shard_words: int) -> DataFrame:
    """The ``key`` of every phrase of ``length`` words that reaches its share of the support in some shard.

    Only phrases whose two parts of one word less are in the table ``parts`` are counted.
    """

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, starts in _shards(batches, shard_words):
            part_keys, whole = words.phrases(length - 1)
            fits = _contains(parts, part_keys) & whole
            keys, whole = words.phrases(length)
            whole = whole & fits[:len(whole)] & fits[1:len(whole) + 1]
            whole[starts:] = False
            keys = np.sort(keys[whole])
            first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.empty(0, int)
            times = np.diff(np.append(first, len(keys)))
            enough = times * total >= support * starts
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[first][enough].view(np.int64)), pa.array(times[enough])], ["key", "times"])

    reported = texts.mapInArrow(mine, "key long, times long").groupBy("key").agg(F.sum("times").alias("times"))
    # Shards whose share of the support is one occurrence at most report every phrase, so these sums are complete.
    complete = support * shard_words <= total
    return reported.where(F.col("times") >= (support if complete else 1)).select("key")


def _counted(texts: DataFrame, candidates: np.ndarray, support: int, shard_words: int) -> DataFrame:
    """``words`` (their keys) and ``a``, the exact count in all texts, of the frequent phrases among the candidates."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, starts in _shards(batches, shard_words):
            for length in range(2, LONGEST + 1):
                keys, whole = words.phrases(length)
                at = np.flatnonzero((whole & _contains(candidates, keys))[:starts])
                _, first, times = np.unique(keys[at], return_index=True, return_counts=True)
                rows = words.keys[at[first][:, None] + np.arange(length)].view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.ListArray.from_arrays(np.arange(len(first) + 1, dtype=np.int32) * length, rows.ravel()),
                    pa.array(times)], ["words", "times"])

    return (texts.mapInArrow(count, "words array<long>, times long")
            .groupBy("words").agg(F.sum("times").alias("a")).where(F.col("a") >= support).checkpoint())


def collocations(docs: DataFrame, text: str = "text", language: str = "lang", support: int = 30,
                 most: int = 2000, cover_percent: int = 80, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of two to four words takes part when it occurs ``support`` times
    (``a``), overlaps included.  Cut in two, its parts occur ``l`` and ``r``
    times, and the score is 2,000,000 * a / (l + r), rounded down, at its
    lowest cut.  A phrase is left out when a longer one holds at least
    ``cover_percent`` of its occurrences.  ``n`` counts all words of the
    language.  Only A to Z are put in lower case.  A NULL language counts as
    ``und``; NULL and empty texts have no words; no frequent phrase, no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.coalesce(language, F.lit(NO_LANGUAGE)).alias("lang"), F.col(text).alias("text")).where("text <> ''")
    words = _frequent_words(texts, support)
    sizes = words.where("word IS NULL").select("lang", F.col("n"))
    words = words.where("word IS NOT NULL")
    total = sizes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    parts = _bit_table(words.select("key"))
    candidates = np.zeros_like(parts)
    for length in range(2, LONGEST + 1):
        parts = _bit_table(_locally_frequent(texts, length, parts, support, total, shard_words))
        candidates |= parts
    phrases = _counted(texts, candidates, support, shard_words)
    return _best(phrases, words, sizes, most, cover_percent)


def _best(phrases: DataFrame, words: DataFrame, sizes: DataFrame, most: int, cover_percent: int) -> DataFrame:
    """Score the counted phrases and name the best of each language."""
    size = F.size("words")
    times = phrases.select("words", "a").union(words.select(F.array("key"), "n"))
    cuts = phrases.select("words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    left = times.select(F.col("words").alias("left"), F.col("a").alias("l"))
    right = times.select(F.col("words").alias("right"), F.col("a").alias("r"))
    score = F.expr("CAST(2000000 AS DECIMAL(7, 0)) * CAST(a AS DECIMAL(19, 0)) DIV (CAST(l AS DECIMAL(19, 0)) + r)")
    scored = (
        cuts.withColumns({"left": F.slice("words", 1, F.col("cut")), "right": F.slice("words", F.col("cut") + 1, size)})
        .join(left, "left").join(right, "right")
        .groupBy("words", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
        .select("words", "a", "best.score", "best.l", "best.r")
    )
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda length: F.transform(
        F.sequence(F.lit(1), size - length + 1), lambda start: F.slice("words", start, length))))
    longest = phrases.where(size > 2).select(F.explode(inner).alias("words"), F.col("a").alias("longer")).groupBy(
        "words").agg(F.max("longer").alias("longer"))
    free = scored.join(longest, "words", "left").where(
        F.col("longer").isNull() | (F.col("longer").cast("decimal(19, 0)") * 100 < F.col("a").cast("decimal(19, 0)") * cover_percent))

    first_word = words.select(F.col("key").alias("first"), "lang")
    named = free.withColumn("first", F.col("words")[0]).join(first_word, "first")
    order = [F.desc("score"), F.desc("a")]
    # Ties with the last place stay until their texts, which break them, are known.
    top = named.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(
        F.col("place") <= most).drop("longer", "first", "place").checkpoint()
    spelled = (
        top.select("words", F.posexplode("words").alias("at", "key")).join(words.select("key", "word"), "key")
        .groupBy("words").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelled"))
        .select("words", F.array_join(F.transform("spelled", lambda s: s["word"]), " ").alias("phrase"))
    )
    place = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))
    return (
        top.join(spelled, "words").withColumn("rank", place.cast("long")).where(F.col("rank") <= most)
        .join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
