"""Language identification by unigram piece models over a fixed vocabulary.

Each language gives every piece of a public SentencePiece vocabulary a
probability.  A word's probability is the sum over all ways to cut it into
pieces, found with the forward algorithm; a text's is the product over its
words.  Words are runs of letters, in lower case.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F

from clickflow.llm.textblock import text_blocks, use_short_batches, with_text_columns

#: Signs like ½ count as word characters of a pattern, but are no letters.
_SIGNS = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isnumeric() and not c.isalpha() and not c.isdecimal())
LETTERS = re.compile(rf"[^\W\d_{_SIGNS}]+")
#: The same runs where no such sign is near; many times faster than a pattern that excludes each sign.
RUNS = re.compile(r"[^\W\d_]+")
SPACE = "▁"
#: Longer words are scored in parts of this length, so that their probability stays above zero.
PART = 30
#: Probabilities are multiplied by this per character while they are summed, so that the sums of rare pieces stay above zero.
SCALE = 1e8
#: Words whose scores a task holds at once.
HELD_SCORES = 100_000
#: Distinct words of a language that a task gathers before it counts their pieces.
HELD_WORDS = 50_000
UNKNOWN = "und"


def letter_words(text: str | None) -> list[str]:
    """The words of a text, long ones cut into parts."""
    words = RUNS.findall((text or "").lower())
    if not "".join(words).isalpha():
        words = [w for run in words for w in ([run] if run.isalpha() else LETTERS.findall(run))]
    if words and len(max(words, key=len)) > PART:
        words = [w[i:i + PART] for w in words for i in range(0, len(w), PART)]
    return words


@dataclass
class LanguageModel:
    """Piece probabilities: one row per piece id, one column per language."""

    languages: list[str]
    probabilities: np.ndarray
    vocabulary: bytes


@lru_cache(maxsize=2)
def _library(vocabulary: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=vocabulary)


@lru_cache(maxsize=2)
def _automaton(vocabulary: bytes) -> ahocorasick.Automaton:
    """Finds every piece that ends at a character."""
    library, found = _library(vocabulary), ahocorasick.Automaton()
    for i in range(library.vocab_size()):
        if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i)):
            piece = library.id_to_piece(i)
            found.add_word(piece, i)
    found.make_automaton()
    return found


@lru_cache(maxsize=2)
def _lengths(vocabulary: bytes) -> np.ndarray:
    library = _library(vocabulary)
    return np.array([len(library.id_to_piece(i)) for i in range(library.vocab_size())])


def _merge_unknown(counts: np.ndarray, library: sentencepiece.SentencePieceProcessor, smoothing: float) -> None:
    """Count characters outside the vocabulary as the unknown piece, which is how words are scored.

    The library encodes each as the bytes of its UTF-8 form; all but its
    first byte lie between 0x80 and 0xBF.
    """
    byte_ids = np.array([library.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
    first = np.delete(byte_ids, np.arange(0x80, 0xC0))
    counts[library.unk_id()] += (counts[first] - smoothing).sum(axis=0)
    counts[byte_ids] = smoothing


def train_languages(docs: DataFrame, vocabulary: bytes, label: str = "lang", smoothing: float = 0.5) -> LanguageModel:
    """Count the pieces of every text with a label; at most vocabulary x languages counts reach the driver.

    Rows with a NULL text or label teach nothing.  Without any labelled row
    the model has no language and answers ``und`` for every text.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = _library(vocabulary)
        totals: dict[str, np.ndarray] = {}
        words: dict[str, Counter] = {}

        def add(language: str) -> None:
            held = words.pop(language)
            total = totals.setdefault(language, np.zeros(library.vocab_size(), np.int64))
            pieces = library.encode(list(held), num_threads=1)
            times = np.repeat(np.fromiter(held.values(), np.int64, len(held)), list(map(len, pieces)))
            flat = np.fromiter(chain.from_iterable(pieces), np.int64, len(times))
            total += np.bincount(flat, times, len(total)).astype(np.int64)

        for batch, texts in text_blocks(batches):
            for language, text in zip(batch.column("label").to_pylist(), texts):
                words.setdefault(language, Counter()).update(letter_words(text))
            for language in [name for name, held in words.items() if len(held) > HELD_WORDS]:
                add(language)
        for language in list(words):
            add(language)
        for language, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(seen), pa.string()), pa.array(seen), pa.array(total[seen])],
                ["language", "piece", "times"])

    use_short_batches(docs.sparkSession)
    labelled = docs.select(F.col(label).alias("label"), "text").dropna()
    counts = (
        labelled.mapInArrow(count, "language string, piece long, times long")
        .groupBy("language", "piece").agg(F.sum("times").alias("times")).toArrow()
    )
    languages = sorted(set(counts["language"].to_pylist()))
    table = np.full((_library(vocabulary).vocab_size(), len(languages)), smoothing)
    columns = np.searchsorted(np.array(languages, object), np.array(counts["language"].to_pylist(), object))
    np.add.at(table, (counts["piece"].to_numpy(), columns), counts["times"].to_numpy())
    _merge_unknown(table, _library(vocabulary), smoothing)
    return LanguageModel(languages, table / table.sum(axis=0), vocabulary)


def word_log_probabilities(words: list[str], vocabulary: bytes, probabilities: np.ndarray) -> np.ndarray:
    """The log-probability of each word in each language, summed over all its segmentations."""
    lengths = _lengths(vocabulary)
    joined = SPACE + SPACE.join(words)
    matches = np.fromiter(chain.from_iterable(_automaton(vocabulary).iter(joined)), np.int64).reshape(-1, 2)
    last, piece = matches.T
    length = lengths[piece]
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    starts = np.cumsum(sizes) - sizes
    # A character outside the vocabulary is a piece of its own: the unknown one.
    alone = np.ones(len(joined), bool)
    alone[last[length == 1]] = False
    alone = np.flatnonzero(alone)
    last = np.concatenate((last, alone))
    piece = np.concatenate((piece, np.full(len(alone), _library(vocabulary).unk_id())))
    length = np.concatenate((length, np.ones(len(alone), np.int64)))

    order = np.argsort(last, kind="stable")
    last, piece, length = last[order], piece[order], length[order]
    scale = SCALE ** np.arange(length.max() + 1)
    word_start = np.repeat(starts, sizes)[last]
    # Cell i + 1 holds the probability up to character i; a word's first pieces start from 1.
    forward = np.ones((len(joined) + 1, probabilities.shape[1]))
    depth = last - word_start
    order = np.argsort(depth.astype(np.int16), kind="stable")
    for edges in np.split(order, np.cumsum(np.bincount(depth))[:-1]):  # pieces that end equally deep in their words
        end = last[edges]
        first = np.flatnonzero(np.concatenate(([True], end[1:] != end[:-1])))
        before = end - length[edges]
        reached = probabilities[piece[edges]] * scale[length[edges], None] * np.where(
            (before >= word_start[edges])[:, None], forward[before + 1], 1.0)
        forward[end[first] + 1] = np.add.reduceat(reached, first)
    return np.log(forward[starts + sizes]) - sizes[:, None] * np.log(SCALE)


class WordScores(dict):
    """Row numbers of words in ``table``, their log-probabilities; starts anew when it holds too many."""

    def __init__(self, languages: int, vocabulary: bytes, probabilities: bytes):
        super().__init__()
        self.vocabulary = vocabulary
        self.probabilities = np.frombuffer(probabilities).reshape(-1, languages)
        self.table = np.empty((50_000, languages))

    def of(self, texts: list[list[str]]) -> np.ndarray:
        """The scores of all words of the texts, in order."""
        if len(self) > HELD_SCORES:
            self.clear()
        new = list(set().union(*texts) - self.keys())
        if new:
            start, end = len(self), len(self) + len(new)
            if end > len(self.table):
                self.table = np.concatenate((self.table, np.empty((end, self.table.shape[1]))))
            self.table[start:end] = word_log_probabilities(new, self.vocabulary, self.probabilities)
            self.update(zip(new, range(start, end)))
        return self.table[np.fromiter(map(self.__getitem__, chain.from_iterable(texts)), np.int64)]


@lru_cache(maxsize=1)
def word_scores(languages: int, vocabulary: bytes, probabilities: bytes) -> WordScores:
    """Kept until the task ends, as most words of a language come up again."""
    return WordScores(languages, vocabulary, probabilities)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the language's share of the text's total probability.

    A text that is NULL or has no letter gets ``und`` and score 0.  Ties go
    to the first language in code point order.  Input columns of these names
    are replaced.
    """

    def predict(texts: list[str | None]) -> list:
        held = [letter_words(t) for t in texts]
        counts = np.array(list(map(len, held)))
        names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        some = np.flatnonzero(counts)
        if len(some) and model.languages:
            known = word_scores(len(model.languages), model.vocabulary, model.probabilities.tobytes())
            starts = (np.cumsum(counts) - counts)[some]
            total = np.add.reduceat(known.of(held), starts)
            best = total.argmax(axis=1)
            names[some] = np.array(model.languages, object)[best]
            scores[some] = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        return [pa.array(names, pa.string()), scores]

    return with_text_columns(docs, "lang_pred string, score double", predict, block_chars=200_000,
                             finish=word_scores.cache_clear)
