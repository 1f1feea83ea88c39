"""Near-duplicate documents: an exact Jaccard join on sets of five-word shingles.

Two texts link when their shingle sets have at least 75% of their union in
common.  Comparing all pairs is out of the question, so each set is sorted
with its rarest shingles first.  Sets that link must share one of their first
few shingles, and only such pairs are looked at.  Three filters drop most of
them unseen: by set size, by the position of the shared shingle, and by
parity signatures, which bound how much the rest of the sets can differ.

Equal sets count as one node from the start.  Where few sets share a shingle,
all their pairs are looked at.  Where many do, they are often a group of
copies: those are first compared with one of them, and only sets that remain
in different groups are then compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from clickflow.config import ensure_checkpoint_dir
from clickflow.functions.joins import MOST_ROWS, hash_bit, with_bits
from clickflow.llm.components import connected_components
from clickflow.llm.textblock import TextBlock, mix, sequence_hashes, text_blocks, with_text_columns

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75
#: So many of the most frequent shingles are told to all tasks.  The rest tie for rare, which changes no result.
FREQUENT_SHINGLES = 100_000
#: Shingles that a task holds before it counts them.
HELD_SHINGLES = 1_000_000
SIGNATURE_BITS = 512
#: Up to so many sets that share a shingle are compared with each other at once.
FEW_SETS = 16
ENTRY = ("node", "size", "position", "indexed")


@dataclass
class ShingleSets:
    """The distinct shingles of some texts, sorted by text."""

    n: int
    text: np.ndarray
    shingle: np.ndarray

    def __post_init__(self):
        self.sizes = np.bincount(self.text, minlength=self.n)
        self.starts = np.cumsum(self.sizes) - self.sizes

    @classmethod
    def of(cls, texts: list[str | None]) -> ShingleSets:
        block = TextBlock(texts, fold_case=True)
        words = block.word_hashes()
        windows = block.windows(SHINGLE_WORDS)
        text, shingle = [block.word_text[windows]], [sequence_hashes(words, windows, SHINGLE_WORDS)]
        first = np.cumsum(block.word_counts) - block.word_counts
        for length in range(1, SHINGLE_WORDS):  # a shorter text is one shingle
            short = np.flatnonzero(block.word_counts == length)
            text.append(short)
            shingle.append(sequence_hashes(words, first[short], length) ^ np.uint64(length))
        text, shingle = np.concatenate(text), np.concatenate(shingle)
        order = np.argsort(shingle)
        order = order[np.argsort(text[order].astype(np.uint16 if len(texts) < 2**16 else np.int64), kind="stable")]
        text, shingle = text[order], shingle[order]
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])
        return cls(len(texts), text[new], shingle[new])

    def nodes(self) -> np.ndarray:
        """One number per text, equal for equal sets."""
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(self.shingle), dtype=np.uint64)))
        return mix(sums[self.starts + self.sizes] - sums[self.starts] + mix(self.sizes)).view(np.int64)

    def signatures(self) -> np.ndarray:
        """Bits per text; two sets differ in at least as many shingles as their bits differ."""
        bits = np.bincount(self.text * SIGNATURE_BITS + (self.shingle % SIGNATURE_BITS).astype(np.int64),
                           minlength=self.n * SIGNATURE_BITS) % 2
        return np.packbits(bits.astype(bool)).view(np.int64)

    def long_signatures(self) -> pa.ListArray:
        """Signatures with at least a bit per shingle, for sets that are too large for the short ones; else NULL.

        Their lengths double from one to the next, so a signature folds onto a shorter one.
        """
        large = self.sizes > SIGNATURE_BITS
        bits = np.where(large, SIGNATURE_BITS, 0)
        while (short := large & (bits < self.sizes)).any():
            bits[short] *= 2
        ends = np.cumsum(bits)
        held = large[self.text]
        text = self.text[held]
        at = (ends - bits)[text] + (self.shingle[held] % bits[text].astype(np.uint64)).astype(np.int64)
        parity = np.bincount(at, minlength=ends[-1] if len(ends) else 0) % 2
        offsets = pa.array(np.append(0, ends // 64).astype(np.int32), mask=np.append(~large, False))
        return pa.ListArray.from_arrays(offsets, np.packbits(parity.astype(bool)).view(np.int64))

    def distinct(self, nodes: np.ndarray) -> ShingleSets:
        """The same texts, with the shingles of each node's first text alone."""
        keep = np.zeros(self.n, bool)
        keep[np.unique(nodes, return_index=True)[1]] = True
        held = keep[self.text]
        return ShingleSets(self.n, self.text[held], self.shingle[held])


def _describe(texts: list[str | None]) -> list:
    sets = ShingleSets.of(texts)
    words = SIGNATURE_BITS // 64
    offsets = np.arange(0, (sets.n + 1) * words, words, dtype=np.int32)
    return [sets.sizes, pa.array(sets.nodes(), mask=sets.sizes == 0),
            pa.ListArray.from_arrays(offsets, sets.signatures()), sets.long_signatures()]


def _frequent_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles in ascending order, and their counts.

    Each task reports the shingles that several distinct sets share, some
    millions of shingles at a time.
    """

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        shingles, times = np.unique(np.concatenate(held), return_counts=True)
        shingles, times = shingles[times > 1], times[times > 1]
        return pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64)), pa.array(times)], ["shingle", "times"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, seen = [], 0, set()
        for _, texts in text_blocks(batches):
            sets = ShingleSets.of(texts)
            nodes = sets.nodes()
            sets = sets.distinct(nodes)
            new = np.array([node not in seen for node in nodes.tolist()])
            seen.update(nodes.tolist())
            held.append(sets.shingle[new[sets.text]])
            size += len(held[-1])
            if size > HELD_SHINGLES:
                yield counted(held)
                held, size, seen = [], 0, set()
        if held:
            yield counted(held)

    top = (
        docs.select("text").mapInArrow(count, "shingle long, times long")
        .groupBy("shingle").agg(F.sum("times").alias("times"))
        .orderBy(F.desc("times"), "shingle").limit(FREQUENT_SHINGLES).toArrow()
    )
    shingles, times = top["shingle"].to_numpy().view(np.uint64), top["times"].to_numpy()
    order = np.argsort(shingles)
    return shingles[order], times[order]


def _first_shingles(docs: DataFrame, threshold: int) -> DataFrame:
    """Each set's rarest shingles: as many as any set that links with it must share one of.

    ``indexed`` marks those that are enough against sets of at least the same size.
    """
    frequent, times = _frequent_shingles(docs)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_blocks(batches):
            sets = ShingleSets.of(texts)
            nodes = sets.nodes()
            sets = sets.distinct(nodes)
            rank = np.zeros(len(sets.shingle), np.int64)
            if len(frequent):
                at = np.minimum(np.searchsorted(frequent, sets.shingle), len(frequent) - 1)
                rank = np.where(frequent[at] == sets.shingle, times[at], 0)
            order = np.lexsort((sets.shingle, rank, sets.text))
            size = sets.sizes[sets.text]
            position = np.arange(len(order)) - sets.starts[sets.text]
            # Ceilings in whole numbers: a link needs this much in common with any set, or with one as large.
            with_any = -(-threshold * size // 100)
            with_larger = -(-2 * threshold * size // (100 + threshold))
            kept = position <= size - with_any
            columns = [sets.shingle[order].view(np.int64), nodes[sets.text], size, position, position <= size - with_larger]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c[kept]) for c in columns], ["shingle", "node", "size", "position", "indexed"])

    return docs.select("text").mapInArrow(
        first, "shingle long, node long, size long, position long, indexed boolean")


def _is_small(table: DataFrame) -> bool:
    """Whether a checkpointed table is sent to every task as it is."""
    return table.limit(MOST_ROWS + 1).count() <= MOST_ROWS


def _verified(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, threshold: int) -> DataFrame:
    """The checkpointed pairs (``a``, ``b``) of nodes whose sets really link, each compared once."""

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_blocks(batches):
            sets = ShingleSets.of(texts)
            found = sets.nodes()
            sets = sets.distinct(found)
            some = np.flatnonzero(sets.sizes)
            offsets = np.append(sets.starts[some], len(sets.shingle)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[some]), pa.ListArray.from_arrays(offsets, sets.shingle.view(np.int64))], ["node", "shingles"])

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    keys = nodes.join(wanted, "node", "left_semi").select("text_key").checkpoint()
    texts = docs.select("text", F.xxhash64("text").alias("text_key"))
    if _is_small(keys):
        texts = texts.join(F.broadcast(keys), "text_key", "left_semi")
    else:  # A few texts too many do no harm: their sets are in no pair.
        texts = with_bits(texts, "text_key", keys.select(hash_bit(F.col("text_key")).alias("bit")))
    # Not checkpointed: both sides of a pair read the one shuffle by node.
    sets = texts.select("text").mapInArrow(sets_of, "node long, shingles array<long>").groupBy("node").agg(
        F.first("shingles").alias("shingles"))
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - common
    return pairs.join(left, "a").join(right, "b").where(100 * common >= threshold * union).select("a", "b")


def _plausible(pairs: DataFrame, nodes: DataFrame, threshold: int) -> DataFrame:
    """The pairs that sizes and signatures leave open."""
    sides = nodes.select("node", "size", "signature", "long_signature")
    both = pairs.join(sides.alias("x"), F.col("a") == F.col("x.node")).join(
        sides.alias("y"), F.col("b") == F.col("y.node"))
    return both.where(
        _sizes_fit(F.col("x.size"), F.col("y.size"), threshold)
        & _difference_fits("x", "y", threshold) & _long_difference_fits("x", "y", threshold)
    ).select("a", "b")


def _sizes_fit(a: Column, b: Column, threshold: int) -> Column:
    return 100 * F.least(a, b) >= threshold * F.greatest(a, b)


def _may_link(a: Column, b: Column, threshold: int) -> Column:
    """Whether sizes and positions allow a link, when this is the first shingle that two sets share."""
    a_first = F.struct(a["size"], a["node"]) < F.struct(b["size"], b["node"])
    rest = F.least(a["size"] - a["position"], b["size"] - b["position"])
    return (
        F.when(a_first, a["indexed"]).otherwise(b["indexed"]) & _sizes_fit(a["size"], b["size"], threshold)
        & ((100 + threshold) * rest >= threshold * (a["size"] + b["size"]))
    )


def _difference_fits(a: str, b: str, threshold: int) -> Column:
    """Whether the signatures leave room for a link: linked sets differ in few shingles."""
    differing = sum(F.bit_count(F.col(f"{a}.signature")[i].bitwiseXOR(F.col(f"{b}.signature")[i]))
                    for i in range(SIGNATURE_BITS // 64))
    return (100 + threshold) * differing <= (100 - threshold) * (F.col(f"{a}.size") + F.col(f"{b}.size"))


def _long_difference_fits(a: str, b: str, threshold: int) -> Column:
    """The same for the long signatures; true where they are missing or too different in length."""

    def folded(bits: Column, length: Column) -> Column:
        halves = F.zip_with(F.slice(bits, 1, length), F.slice(bits, length + 1, length), lambda p, q: p.bitwiseXOR(q))
        return F.when(F.size(bits) == 2 * length, halves).otherwise(bits)

    of_a, of_b = F.col(f"{a}.long_signature"), F.col(f"{b}.long_signature")
    length = F.least(F.size(of_a), F.size(of_b))
    # Words without a partner give NULL, and so does their sum.
    words = F.zip_with(folded(of_a, length), folded(of_b, length), lambda p, q: F.bit_count(p.bitwiseXOR(q)))
    differing = F.aggregate(words, F.lit(0), lambda total, word: total + word)
    fits = (100 + threshold) * differing <= (100 - threshold) * (F.col(f"{a}.size") + F.col(f"{b}.size"))
    return F.when(of_a.isNull() | of_b.isNull(), True).otherwise(F.coalesce(fits, F.lit(True)))


def _shared_shingles(docs: DataFrame, threshold: int) -> DataFrame:
    """The first shingles that several nodes share, checkpointed.

    ``close`` lists the later nodes of the shingle that may link with this
    one.  It is NULL where more than ``FEW_SETS`` nodes share the shingle;
    ``pivot`` is one of them.
    """
    group = Window.partitionBy("shingle")
    shared = (
        _first_shingles(docs, threshold)
        .withColumns({"pivot": F.min("node").over(group), "last": F.max("node").over(group)})
        .where("pivot <> last").drop("last").distinct()
    )
    by_node = group.orderBy("node")
    entry = F.struct(*ENTRY)
    met = shared.withColumns({
        "held": F.count("*").over(by_node.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
        "later": F.collect_list(entry).over(by_node.rowsBetween(1, FEW_SETS - 1)),
        "own": entry,
    })
    close = F.filter("later", lambda other: _may_link(F.col("own"), other, threshold))
    return (
        met.withColumn("close", F.when(F.col("held") <= FEW_SETS, F.transform(close, lambda other: other["node"])))
        .where("close IS NULL OR size(close) > 0").drop("held", "later", "own").checkpoint()
    )


def _links(docs: DataFrame, nodes: DataFrame, threshold: int) -> DataFrame:
    """Links between nodes that connect all documents that belong together."""
    found = _shared_shingles(docs, threshold)
    shared = found.where("close IS NULL").drop("close")
    stars = shared.where("node <> pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b"))
    close = found.where("close IS NOT NULL").select(F.col("node").alias("a"), F.explode("close").alias("b"))
    compared = _plausible(stars.union(close).distinct(), nodes, threshold).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).checkpoint()
    links = _verified(compared, docs, nodes, threshold).checkpoint()
    groups = connected_components(links)

    # What remains: sets that share a shingle with many others but are not in one group yet.
    entries = (
        shared.join(groups, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
        .drop("pivot").checkpoint()
    )
    sizes = entries.groupBy("shingle", "component").agg(F.count("*").alias("held"))
    main = sizes.groupBy("shingle").agg(
        F.max_by("component", F.struct("held", "component")).alias("main"), F.count("*").alias("groups")
    ).where("groups > 1").drop("groups")
    open_entries = entries.join(main, "shingle").join(nodes.select("node", "signature"), "node")
    minor, other = open_entries.where("component <> main").alias("x"), open_entries.alias("y")
    candidates = minor.join(
        other,
        (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component"))
        & _may_link(F.struct(*[f"x.{c}" for c in ENTRY]), F.struct(*[f"y.{c}" for c in ENTRY]), threshold)
        & _difference_fits("x", "y", threshold),
    ).select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
    candidates = _plausible(candidates.join(compared, ["a", "b"], "left_anti"), nodes, threshold).checkpoint()
    return links.union(_verified(candidates, docs, nodes, threshold))


def _grouped(docs: DataFrame, threshold: int) -> tuple[DataFrame, DataFrame]:
    """Every row with its set's node, and every node with its component."""
    ensure_checkpoint_dir(docs.sparkSession)
    described = with_text_columns(
        docs.select("doc_id", "text"),
        "n_shingles long, node long, signature array<long>, long_signature array<long>", _describe)
    described = described.select(
        "doc_id", "n_shingles", "node", "signature", "long_signature", F.xxhash64("text").alias("text_key")).checkpoint()
    # The first document of a node: the smallest id, rows without one last.
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    nodes = described.where("node IS NOT NULL").groupBy("node").agg(
        F.min(order).alias("first"), F.first("n_shingles").alias("size"), F.first("signature").alias("signature"),
        F.first("long_signature").alias("long_signature"),
    ).select("node", "first", "size", "signature", "long_signature", "first.text_key").checkpoint()
    groups = connected_components(_links(docs, nodes, threshold))
    grouped = nodes.join(groups, "node", "left").select(
        "node", "first", F.coalesce("component", "node").alias("component"))
    return described.drop("signature", "long_signature"), grouped


def near_duplicates(docs: DataFrame, threshold: int = THRESHOLD_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links reach.  A text that
    is NULL or has no word has no shingle and links with nothing; one of fewer
    than five words is a single shingle.  Rows without an id take part, and
    get NULL when no row with an id belongs to them.
    """
    described, grouped = _grouped(docs, threshold)
    ids = grouped.groupBy("component").agg(F.min("first.doc_id").alias("component_id"))
    labels = grouped.join(ids, "component").select("node", "component_id")
    return described.join(labels, "node", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, threshold: int = THRESHOLD_PERCENT) -> DataFrame:
    """The rows of ``docs`` without near duplicates: the first document of each group stays.

    Texts without a word are linked with nothing and stay, once per id.
    """
    described, grouped = _grouped(docs, threshold)
    first = grouped.groupBy("component").agg(F.min("first").alias("first"))
    rows = described.groupBy("doc_id", "text_key").agg(F.count("*").alias("_rows"))
    same_row = lambda of: F.col("_id").eqNullSafe(of["doc_id"]) & (F.col("_key") == of["text_key"])
    first = first.select(F.col("first.doc_id").alias("_id"), F.col("first.text_key").alias("_key"))
    kept = first.join(rows, same_row(rows)).select("_id", "_key", "_rows").checkpoint()
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))
    same_text = keyed["doc_id"].eqNullSafe(kept["_id"]) & (keyed["_text_key"] == kept["_key"])
    # Only repeated rows have to meet each other; the others stay where they are.
    if _is_small(kept):
        named = keyed.join(F.broadcast(kept), same_text)
        single, repeated = named.where("_rows = 1"), named.where("_rows > 1")
    else:
        single, unsure = _by_bits(keyed, rows, kept)
        repeated = unsure.join(kept, same_text)
    wordless = keyed.where(~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)))
    repeated = repeated.select(keyed.columns).union(wordless).dropDuplicates(["doc_id", "_text_key"])
    return single.select(keyed.columns).union(repeated).drop("_text_key")


def _by_bits(keyed: DataFrame, rows: DataFrame, kept: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``keyed`` that surely stay, and those that may: they repeat or share their bit with others."""
    kept_bits = kept.select(hash_bit(F.xxhash64("_id", "_key")).alias("bit")).distinct()
    held = rows.select(hash_bit(F.xxhash64("doc_id", "text_key")).alias("bit"), "_rows").groupBy("bit").agg(
        F.sum("_rows").alias("held")).join(kept_bits, "bit", "left_semi").checkpoint()
    hashed = keyed.withColumn("_row_key", F.xxhash64("doc_id", "_text_key"))
    return tuple(with_bits(hashed, "_row_key", held.where(which).select("bit")) for which in ("held = 1", "held > 1"))
