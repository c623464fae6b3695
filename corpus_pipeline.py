"""From raw documents to packed training windows, stage by stage.

Every stage takes (spark, docs, folder of tables) and returns a table with the columns of documents; the last returns
pieces of documents in windows. Stages can be run one by one, with a table written after each. Documents may have further
columns of any name, which stay as they are.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smolt.llm import language_id, near_copies, packing, personal_data, quality_rules
from smolt.llm.words import checkpointed, documents, tokenizer_file


#: Columns of documents that stages read or fill in.
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keeping_columns(stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """The stage with all other columns under names of their own meanwhile, so that none clashes with those it adds."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        names = [name if name in COLUMNS else f"further_column_{i}" for i, name in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*names), sf_dir).select(*names).toDF(*docs.columns)

    return run


@keeping_columns
def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that can be told; `lang` is filled in where it was missing.

    If no document has a language to learn from, all with a letter are kept and their `lang` stays null.
    """
    prototypes = language_id.learn(docs)
    if not prototypes:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(docs, prototypes).where(F.col("lang_pred") != language_id.UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred"))


@keeping_columns
def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that break no quality rule."""
    return quality_rules.judge(docs).where("broken_rule is null")


@keeping_columns
def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.one_of_each(docs)


@keeping_columns
def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and secrets replaced by the names of their kinds."""
    clean = personal_data.redact(personal_data.find(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents in windows of 1024 tokens."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near copies", without_near_copies),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, with a checkpoint after each but the last."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = checkpointed(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
