"""Words, lines and hashes of many texts at once, as numpy arrays.

The operators read texts in Arrow batches.  ``TextBlock`` lays a few of them
out as one array of code points, so that word boundaries, span hashes and
counts come from array operations instead of a Python loop per word.

A word is a run of characters other than the space and U+0009 to U+000D.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Texts are handled in blocks of about this many characters, so that the arrays fit a core's cache.
#: A longer text is a block of its own.
BLOCK_CHARS = 60_000

#: Spark hands texts to Python in batches of about this size; thousands of long texts at once would fill the memory.
BATCH_BYTES = "4m"

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n-1 of the hash base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, BLOCK_CHARS + 1)
        _powers = tuple(
            np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(size - 1, base, np.uint64))))
            for base in (_BASE, _INVERSE)
        )
    return _powers[0][:n], _powers[1][:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so no two values meet)."""
    values = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def sequence_hashes(items: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` items that begins at one of ``starts``."""
    runs = max(len(items) - length + 1, 0)
    total = np.zeros(runs, np.uint64)
    for k in range(length):
        total *= np.uint64(_BASE)
        total += items[k:k + runs]
    return mix(total[starts])


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order; sorting beats the hash table of ``np.unique``."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


class TextBlock:
    """Some texts as one array of code points; a NULL text counts as empty."""

    def __init__(self, texts: list[str | None], fold_case: bool = False):
        texts = [t or "" for t in texts]
        self.n = len(texts)
        self.lengths = np.fromiter(map(len, texts), np.int64, self.n)
        codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        if fold_case:
            codes = np.where((codes >= 65) & (codes <= 90), codes + np.uint32(32), codes)
        self.codes = codes
        self.text_starts = np.concatenate(([0], np.cumsum(self.lengths + 1)))
        blank = (codes == 32) | ((codes >= 9) & (codes <= 13))
        edges = np.flatnonzero(np.diff(np.concatenate(([True], blank)).astype(np.int8)))
        self.word_starts, self.word_ends = edges[0::2], edges[1::2]
        self.word_text = self.text_of(self.word_starts)
        self.word_counts = self.count(self.word_text)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """The index of the text at each position."""
        return np.searchsorted(self.text_starts, positions, side="right") - 1

    def count(self, text_index: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """How often each text occurs in ``text_index``, or the sum of its weights."""
        return np.bincount(text_index, weights, self.n).astype(np.int64)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the characters from each start up to its end."""
        powers, inverses = _powers_up_to(len(self.codes) + 1)
        terms = (self.codes.astype(np.uint64) + np.uint64(1)) * powers[:-1]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)))
        return mix((sums[ends] - sums[starts]) * inverses[starts])

    def word_hashes(self) -> np.ndarray:
        return self.span_hashes(self.word_starts, self.word_ends)

    def windows(self, length: int) -> np.ndarray:
        """Indexes of the words that begin a run of ``length`` words of one text."""
        last = len(self.word_text) - length + 1
        if last <= 0:
            return np.empty(0, np.int64)
        return np.flatnonzero(self.word_text[:last] == self.word_text[length - 1:])


def block_ranges(texts: list[str | None], block_chars: int = BLOCK_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts with about ``block_chars`` characters each."""
    start = held = 0
    for i, text in enumerate(texts):
        size = len(text or "") + 1
        if held and held + size > block_chars:
            yield start, i
            start, held = i, 0
        held += size
    if start < len(texts):
        yield start, len(texts)


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                block_chars: int = BLOCK_CHARS) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Slices of the batches, each with its texts as Python strings."""
    for batch in batches:
        texts = batch.column(column).to_pylist()
        for start, end in block_ranges(texts, block_chars):
            yield batch.slice(start, end - start), texts[start:end]


def use_short_batches(spark: SparkSession) -> None:
    """Bound the batches that this session hands to Python by ``BATCH_BYTES``, not by rows alone."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def with_text_columns(docs: DataFrame, added: str, compute: Callable[[list[str | None]], list],
                      column: str = "text", block_chars: int = BLOCK_CHARS,
                      finish: Callable[[], None] = lambda: None) -> DataFrame:
    """``docs`` with columns computed from whole texts.

    ``added`` lists the new columns as DDL, and ``compute`` turns a list of
    texts into their arrays.  An input column of the same name is replaced.
    ``finish`` runs at the end of each task, to free what ``compute`` holds:
    later tasks run in the same Python process.
    """
    use_short_batches(docs.sparkSession)
    new = StructType.fromDDL(added)
    names = {f.name.lower() for f in new.fields}
    kept = [f for f in docs.schema.fields if f.name.lower() not in names or f.name == column]
    if column.lower() in names:
        raise ValueError(f"the text column {column} cannot be one of the new columns")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            for batch, texts in text_blocks(batches, column, block_chars):
                columns = [batch.column(f.name) for f in kept] + [
                    a if isinstance(a, pa.Array) else pa.array(a) for a in compute(texts)]
                yield pa.RecordBatch.from_arrays(columns, [f.name for f in kept] + new.names)
        finally:
            finish()

    return docs.select([f"`{f.name}`" for f in kept]).mapInArrow(run, StructType([*kept, *new.fields]))
