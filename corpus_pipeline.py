"""The corpus pipeline: from raw documents to token ids for training.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame.
Rows with a NULL or empty text hold no letter and leave in the first stage;
repeated rows count one by one until near duplicates are dropped, which keeps
one of them.  NULL sources are a source of their own, an empty table stays
empty, and further columns pass through up to the last stage.
``run`` writes every stage's result as Parquet and hands it to the next one,
so a lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from clickflow.config import run_folder
from clickflow.llm import language_id, mixing, near_duplicates, pieces, quality_rules
from clickflow.llm.over_tables import piece_model


#: A language must be likelier than all others together.
LEAST_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write each document's language to ``lang``; drop documents whose language cannot be told.

    Those hold no letter, or fit no language better than all others together.
    """
    model = language_id.train_languages(docs, piece_model())
    told = language_id.identify_languages(docs, model).where(
        (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return told.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules, and hosts most of whose documents do."""
    return quality_rules.judge_documents(docs).where("kept").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the mix needs it; sources weigh 3, 1 and 2 in turn."""
    weigh = lambda sources: {s: (3, 1, 2)[i % 3] for i, s in enumerate(sources)}
    mixed = mixing.mix_sources(docs, weigh, total_share=1.5, most_epochs=2.0)
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document, each with an end id."""
    return pieces.encode_texts(docs.select("doc_id", "source", "text"), piece_model()).drop("text")


STAGES = [
    ("language ID", keep_known_languages),
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("source mixing", mix_sources),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
