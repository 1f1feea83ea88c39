"""Toxicity scores from boosted trees over a few dense features.

A lexicon of words and word beginnings is learned from labelled texts.  Each
text is then described by how densely lexicon entries occur, how near they
are to a second-person word, and by its capitals, punctuation and characters
that disguise words ("id1ot").  Gradient-boosted trees score the features,
and isotonic regression turns the scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, functions as F

from clickflow.config import ensure_checkpoint_dir
from clickflow.llm.textblock import TextBlock, sequence_hashes, text_blocks, with_text_columns

#: Words that address the reader, in English, German, French, Spanish, Italian and Portuguese.
SECOND_PERSON = ("you", "your", "yours", "u", "ur", "du", "dich", "dir", "dein", "deine", "ihr", "euch", "tu", "te",
                 "toi", "ton", "ta", "tes", "vous", "votre", "vos", "tú", "ti", "tus", "usted", "ustedes", "vosotros",
                 "voi", "você", "vocês")
#: Insults that count from the start, however few labelled texts there are.
INSULTS = ("idiot", "moron", "stupid", "loser", "scum", "trash", "pathetic", "worthless", "disgusting", "clown", "dumb",
           "imbecile", "bastard", "asshole", "bitch", "retard", "vermin", "filth")
INSULT_WEIGHT = 3.0
#: Characters that stand for letters inside disguised words.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}
#: Beginnings of this many letters are lexicon candidates beside whole words.
BEGINNINGS = (4, 5, 6)
NEAR_WORDS = 5
FEATURES = ("lexicon_share", "lexicon_hits", "strongest_hit", "hit_weight", "near_second_person", "second_person",
            "capitals", "exclamations", "punctuation", "disguises", "longest_run", "log_words")

_letters = np.zeros(0x3000, bool)
_letters[[i for i in range(0x3000) if chr(i).isalpha() or 0x300 <= i < 0x370]] = True
_lower = np.arange(0x3000, dtype=np.uint32)
for _i in range(0x3000):
    if len(chr(_i).lower()) == 1:
        _lower[_i] = ord(chr(_i).lower())
_disguise = np.zeros(128, np.uint32)
for _sign, _letter in DISGUISES.items():
    _disguise[ord(_sign)] = ord(_letter)


class Words:
    """The letter runs of some texts, in lower case and with disguises undone."""

    def __init__(self, texts: list[str | None]):
        self.block = block = TextBlock(texts)
        low = np.minimum(block.codes, 0x2FFF)
        letter = _letters[low] | (block.codes >= 0x3040)
        inside = np.zeros(len(letter), bool)
        inside[1:-1] = letter[:-2] & letter[2:]
        meant = _disguise[np.minimum(block.codes, 127)]
        self.disguised = np.flatnonzero(inside & (meant > 0) & (block.codes < 128))
        codes = np.where(block.codes < 0x3000, _lower[low], block.codes)
        self.capitals = np.flatnonzero(codes != block.codes)
        codes[self.disguised] = meant[self.disguised]
        letter[self.disguised] = True
        edges = np.flatnonzero(np.diff(np.concatenate(([False], letter, [False])).astype(np.int8)))
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.text = block.text_of(self.starts)
        self.counts = np.bincount(self.text, minlength=block.n)
        self.letters = np.bincount(self.text, self.ends - self.starts, block.n)
        block.codes = codes

    def entries(self) -> list[np.ndarray]:
        """Hashes of every word and of its beginnings; a shorter word stands for its own beginning."""
        codes = self.block.codes.astype(np.uint64)
        found = [self.block.span_hashes(self.starts, self.ends)]
        for length in BEGINNINGS:
            long = self.ends - self.starts > length
            hashes = found[0].copy()
            hashes[long] = sequence_hashes(codes, self.starts[long], length) ^ np.uint64(length)
            found.append(hashes)
        return found


_you = Words([" ".join(SECOND_PERSON)]).entries()[0]
_insults = Words([" ".join(INSULTS)]).entries()[0]


@dataclass
class Lexicon:
    """Hashes of words and beginnings in ascending order, and how strongly each marks a toxic text."""

    entries: np.ndarray
    weights: np.ndarray


def learn_lexicon(sample: DataFrame, least_texts: int = 4, least_weight: float = 2.5, most: int = 5_000) -> Lexicon:
    """The ``most`` telling entries that at least ``least_texts`` toxic texts of the sample hold, and the known insults."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            words = Words(texts)
            toxic = batch.column("label").to_numpy() > 0.5
            pairs = np.unique(np.stack([
                np.tile(words.text, len(BEGINNINGS) + 1).astype(np.uint64), np.concatenate(words.entries())]), axis=1)
            entries, at = np.unique(pairs[1], return_inverse=True)
            held = np.bincount(at, toxic[pairs[0].astype(np.int64)], len(entries)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(entries.view(np.int64)), pa.array(held), pa.array(np.bincount(at, minlength=len(entries)))],
                ["entry", "toxic", "texts"])

    texts, toxic_texts = sample.agg(F.count("*"), F.sum("label")).first()
    toxic_texts = toxic_texts or 0.0
    odds = lambda part, rest: (part + 0.5) / (rest + 0.5)
    weight = F.log(odds(F.col("toxic"), F.lit(toxic_texts) - F.col("toxic"))
                   / odds(F.col("texts") - F.col("toxic"), F.lit(texts - toxic_texts) - F.col("texts") + F.col("toxic")))
    rows = (
        sample.mapInArrow(count, "entry long, toxic long, texts long")
        .groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
        .where(F.col("toxic") >= least_texts).withColumn("weight", weight).where(F.col("weight") >= least_weight)
        .orderBy(F.desc(F.col("weight") * F.sqrt("toxic")), "entry").limit(most).select("entry", "weight").toArrow()
    )
    entries = np.concatenate((rows["entry"].to_numpy().view(np.uint64), _insults))
    weights = np.concatenate((rows["weight"].to_numpy(), np.full(len(_insults), INSULT_WEIGHT)))
    entries, first = np.unique(entries, return_index=True)  # a learned weight comes first
    return Lexicon(entries, weights[first])


def text_features(texts: list[str | None], lexicon: Lexicon) -> np.ndarray:
    """One row of ``FEATURES`` per text; all zero for an empty one."""
    words = Words(texts)
    block, n = words.block, len(texts)
    entries = words.entries()
    weight = np.zeros(len(words.text))
    if len(lexicon.entries):
        for hashes in entries:
            at = np.minimum(np.searchsorted(lexicon.entries, hashes), len(lexicon.entries) - 1)
            weight = np.maximum(weight, np.where(lexicon.entries[at] == hashes, lexicon.weights[at], 0))
    hit = weight > 0
    you = np.flatnonzero(np.isin(entries[0], _you))
    near = np.zeros(len(words.text) + 1, np.int64)
    np.add.at(near, np.maximum(you - NEAR_WORDS, 0), 1)
    np.add.at(near, np.minimum(you + NEAR_WORDS + 1, len(words.text)), -1)
    near = (np.cumsum(near)[:-1] > 0) & hit
    strongest = np.zeros(n)
    np.maximum.at(strongest, words.text, weight)

    per_text = lambda positions: np.bincount(block.text_of(positions), minlength=n)
    codes = block.codes
    signs = (codes > 32) & (codes < 127) & ~_letters[np.minimum(codes, 127)]
    same = np.concatenate(([False], (codes[1:] == codes[:-1]) & (codes[1:] > 32)))
    place = np.arange(len(codes))
    run = place - np.maximum.accumulate(np.where(same, 0, place))
    longest = np.maximum.reduceat(run, block.text_starts[:-1]) if n else np.zeros(0)

    count, size = np.maximum(words.counts, 1), np.maximum(block.lengths, 1)
    hits = np.bincount(words.text, hit, n)
    return np.column_stack([
        hits / count, hits, strongest, np.bincount(words.text, weight, n) / count,
        np.bincount(words.text, near, n) / np.maximum(hits, 1), np.bincount(words.text[you], minlength=n) / count,
        per_text(words.capitals) / np.maximum(words.letters, 1), per_text(np.flatnonzero((codes == 33) | (codes == 63))) / size,
        per_text(np.flatnonzero(signs)) / size, per_text(words.disguised) / count, longest, np.log1p(words.counts),
    ])


def with_features(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` with the array column ``features``."""

    def compute(texts: list[str | None]) -> list:
        rows = text_features(texts, lexicon)
        offsets = np.arange(0, rows.size + 1, len(FEATURES), dtype=np.int32)
        return [pa.ListArray.from_arrays(offsets, rows.ravel())]

    return with_text_columns(docs, "features array<double>", compute)


@dataclass
class ToxicityModel:
    """A lexicon, the trees over its features, and their calibration; no trees without both labels to learn from."""

    lexicon: Lexicon
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None
    share: float = 0.0


def _margin(features: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    scored = trees.transform(features.withColumn("_vector", array_to_vector("features")))
    return scored.withColumn("_margin", vector_to_array("_raw")[1]).drop("_vector", "_raw", "_chance", "_class")


def train_toxicity(sample: DataFrame, trees: int = 20, depth: int = 3, seed: int = 7) -> ToxicityModel:
    """Fit ``label`` (0 or 1) of a bounded sample; every fourth text calibrates instead of growing trees."""
    ensure_checkpoint_dir(sample.sparkSession)
    sample = sample.checkpoint()
    lexicon = learn_lexicon(sample)
    rows = with_features(sample, lexicon).withColumn(
        "calibrates", F.pmod(F.xxhash64("text"), F.lit(4)) == 0).drop("text").coalesce(4).checkpoint()
    counts = {(r["calibrates"], r["label"]): r["count"] for r in rows.groupBy("calibrates", "label").count().collect()}
    if len(counts) < 4:
        total = sum(counts.values())
        return ToxicityModel(lexicon, share=sum(n for (_, y), n in counts.items() if y) / total if total else 0.0)
    grower = GBTClassifier(
        featuresCol="_vector", labelCol="label", predictionCol="_class", maxIter=trees, maxDepth=depth,
        stepSize=0.2, minInstancesPerNode=5, seed=seed).setRawPredictionCol("_raw").setProbabilityCol("_chance")
    grown = grower.fit(rows.where("NOT calibrates").withColumn("_vector", array_to_vector("features")))
    calibration = IsotonicRegression(featuresCol="_margin", labelCol="label", predictionCol="score").fit(
        _margin(rows.where("calibrates"), grown))
    return ToxicityModel(lexicon, grown, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``, the probability of label 1, for every whole text.

    NULL and empty texts are scored by their features, which are all zero.  A
    model without trees gives every text the sample's share of label 1.
    Input columns named ``score`` or ``features`` are replaced or dropped.
    """
    docs = docs.drop("score")
    if model.trees is None:
        return docs.withColumn("score", F.lit(model.share))
    scored = model.calibration.transform(_margin(with_features(docs, model.lexicon), model.trees))
    return scored.drop("features", "_margin")
