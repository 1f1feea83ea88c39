"""Exact top-k search by inner product over whole-number vectors.

The k-th best score of each query is located first: every task scores all its
vectors and counts the scores in ranges, the counts are added up, and the
range that holds the k-th score is split again until it is one number wide.
A last pass then returns only scores that reach it.  No vector is skipped,
and no task holds more than one batch of scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from clickflow.config import ensure_checkpoint_dir

#: Queries answered together, and the ranges that a round counts scores in.
QUERY_BLOCK = 1024
RANGES = 512
#: Candidates scored at a time.
STEP = 2048


def whole_vector(vector: str, scale: int) -> Column:
    """floor(scale * x) of every component; NULL for a vector with a NULL or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows; shorter ones are filled with zeros, longer ones keep what a query can meet."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    flat = column.flatten().to_numpy()
    if (lengths == width).all():
        return flat.reshape(len(lengths), width)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    places = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = np.zeros((len(lengths), width))
    out[rows[places < width], places[places < width]] = flat[places < width]
    return out


class _Block:
    """Some queries, and the score from which each one's best k begin."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float, k: int):
        self.ids, self.k = ids, k
        # No score, nor any part of its sum, exceeds the product of the two lengths.
        bound = float(np.sqrt((vectors**2).sum(axis=1)).max(initial=0)) * longest + 1
        kind = np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64
        self.vectors = vectors.astype(kind)
        self.least = np.full(len(ids), -int(bound) - 1)
        self.span = 2 * (int(bound) + 1)  # the k-th score lies in least, ..., least + span - 1
        self.above = np.zeros(len(ids), np.int64)  # scores beyond the span

    @property
    def width(self) -> int:
        """Of each range, so that all of them cover the span."""
        return -(-self.span // RANGES)

    def scores(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ids of candidates, their scores per query, and which of them count."""
        for batch in batches:
            for start in range(0, batch.num_rows, STEP):
                part = batch.slice(start, STEP)
                ids = part.column("id").to_numpy()
                vectors = _matrix(part.column("vector"), self.vectors.shape[1]).astype(self.vectors.dtype)
                yield ids, (self.vectors @ vectors.T).astype(np.int64), self.ids[:, None] != ids

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Scores per query and range, down to where a task's own k-th score lies."""
        counts = np.zeros((len(self.ids), RANGES), np.int64)
        for _, scores, valid in self.scores(batches):
            scores -= self.least[:, None]
            inside = valid & (scores >= 0) & (scores < self.span)
            query, place = np.nonzero(inside)[0], scores[inside] // self.width
            counts += np.bincount(query * RANGES + place, minlength=counts.size).reshape(counts.shape)
        better = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
        query, place = np.nonzero((counts > 0) & (better < self.k))
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array(place), pa.array(counts[query, place])], ["query", "place", "times"])

    def narrow(self, histogram: pa.Table) -> None:
        """Go on with the range that holds each query's k-th score."""
        counts = np.zeros((len(self.ids), RANGES), np.int64)
        counts[histogram["query"].to_numpy(), histogram["place"].to_numpy()] = histogram["times"].to_numpy()
        reached = self.above[:, None] + np.cumsum(counts[:, ::-1], axis=1)[:, ::-1]
        place = np.maximum((reached >= self.k).sum(axis=1) - 1, 0)  # fewer than k scores: all count
        beyond = reached[np.arange(len(place)), place] - counts[np.arange(len(place)), place]
        self.above, self.least = beyond, self.least + place * self.width
        self.span = self.width

    def best(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """All scores above the k-th, and of those equal to it the k smallest ids of each step."""
        for ids, scores, valid in self.scores(batches):
            order = np.argsort(ids, kind="stable")
            ids, scores, valid = ids[order], scores[:, order], valid[:, order]
            tied = valid & (scores == self.least[:, None])
            query, at = np.nonzero(
                (valid & (scores > self.least[:, None])) | (tied & (np.cumsum(tied, axis=1) <= self.k)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(self.ids[query]), pa.array(ids[at]), pa.array(scores[query, at])],
                ["query_id", "vec_id", "score"])


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` best other vectors.

    ``vectors`` has ``id`` and ``vector``, doubles without a fraction.  Ties go
    to the smaller id.  Rows with a NULL id or vector take no part.  A missing
    component counts as zero.  A vector is never its own result; of several
    query rows with one id, one is answered.  Queries go in blocks of about
    ``QUERY_BLOCK``, so that what is sent to every task stays bounded.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    vectors = vectors.select(F.col("id").cast("long").alias("id"), "vector", is_query.alias("is_query")).dropna(
        subset=["id", "vector"])
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    longest, queries = vectors.agg(F.max(length), F.count_if("is_query")).first()
    blocks = max(1, -(-queries // QUERY_BLOCK))
    asked = vectors.where("is_query").withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    candidates = vectors.select("id", "vector")
    found = []
    for number in range(blocks):
        rows = asked.where(F.col("block") == number).groupBy("id").agg(F.min("vector").alias("vector")).toArrow()
        width = max(rows["vector"].combine_chunks().value_lengths().to_pylist(), default=0)
        block = _Block(rows["id"].to_numpy(), _matrix(rows["vector"].combine_chunks(), width), longest or 0.0, k)
        while block.span > 1 and len(block.ids):
            histogram = candidates.mapInArrow(block.count, "query long, place long, times long")
            block.narrow(histogram.groupBy("query", "place").agg(F.sum("times").alias("times")).toArrow())
        found.append(candidates.mapInArrow(block.best, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
