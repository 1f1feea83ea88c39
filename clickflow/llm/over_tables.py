"""One function per corpus job over a folder of tables; each returns its result as a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from clickflow.llm import (
    collocations, labelled, language_id, lm_scoring, mixing, near_duplicates, pieces, private_data, quality_classifier,
    quality_rules, toxicity, vector_search,
)

PIECE_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def piece_model(tokenizer_folder: str | None = None) -> bytes:
    """The SentencePiece model in a folder, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as file:
        return file.read()


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from training: its id's checksum picks one of ``folds`` folds."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds == fold


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's piece ids and the text decoded from them, as digests."""
    model = piece_model()
    tokens = pieces.encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), model)
    return pieces.decode_ids(tokens.drop("text"), model).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that never saw the held-out quarter."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang", held_out(4, 2).alias("held_out"))
    model = language_id.train_languages(docs.where("NOT held_out"), piece_model())
    return language_id.identify_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of one and a half corpora takes from each document.

    Sources weigh 3, 1 and 2 in turn, and none is read more than twice.
    """
    weigh = lambda sources: {s: (3, 1, 2)[i % 3] for i, s in enumerate(sources)}
    mixed = mixing.mix_sources(_table(spark, folder, "documents"), weigh, total_share=1.5, most_epochs=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts and the keep-or-drop verdict of every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    return quality_rules.judge_documents(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector by integer inner product."""
    vectors = _table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), vector_search.whole_vector("embedding", 256).alias("vector"))
    return vector_search.exact_top_k(vectors, F.col("id") % 50 == 0, k=5)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, by a model that never saw the held-out fifth's labels."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", held_out(5, 0).alias("held_out"))
    sample = labelled.labelled_sample(
        docs, _table(spark, folder, "labels"), "quality", ~held_out(5, 0), most=4_000)
    scored = quality_classifier.score_quality(docs, quality_classifier.train_quality(sample))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, by a model that never saw the held-out quarter's labels."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", held_out(4, 2).alias("held_out"))
    sample = labelled.labelled_sample(
        docs, _table(spark, folder, "labels"), "toxic", ~held_out(4, 2), most=20_000)
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity(sample))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def target_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How much more every document resembles those labelled as good than the corpus as a whole."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    good = _table(spark, folder, "labels").where("quality = 1")
    return lm_scoring.score_texts(docs, good).drop("text")


def private_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in every document: counts and a digest of the sure finds, and all spans."""
    found = private_data.find_private_data(_table(spark, folder, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    return found.select(
        "doc_id", *((F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}")
                    for k, kind in enumerate(private_data.KINDS)),
        F.sha2(private_data.span_text("base"), 256).alias("base_sha256"), private_data.span_text("spans").alias("spans"))


def best_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best collocations of every language."""
    return collocations.collocations(_table(spark, folder, "documents"))
