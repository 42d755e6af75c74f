"""A text collection made ready for training, stage by stage.

Toxic documents go, then those in no language, then near duplicates. What is
left is mixed from its sources by target weights and encoded as tokens. Every stage takes
(spark, docs, folder) and returns a DataFrame, which is written as Parquet and read again
as the next stage's documents. All but the last return the columns they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.llm.bpe import encode_documents
from ledgerscope.llm.jobs import TOKENIZER, TOXIC_FROM
from ledgerscope.llm.language_id import UNKNOWN, fit_language_model, language_of
from ledgerscope.llm.simhash_dedup import drop_near_duplicates
from ledgerscope.llm.source_mixing import mix_documents
from ledgerscope.llm.toxicity import fit_toxicity_model, toxicity_of
from ledgerscope.session import new_work_dir
from ledgerscope.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score stays below the limit, learned from the labels there are."""
    labels = spark.read.parquet(table_path(folder, "labels")).select("doc_id", "toxic")
    model = fit_toxicity_model(docs.select("doc_id", "text").join(labels, "doc_id"))
    return docs.where(toxicity_of(F.col("text"), model)["score"] < TOXIC_FROM)


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one or more languages; all with letters, where no document names its language."""
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language_of(F.col("text"), model)["lang"] != UNKNOWN)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle=3, max_bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that their sources meet the target weights."""
    return mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document."""
    tokens = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), decode=False)
    return tokens.select(F.col("id").alias("doc_id"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_identified),
    ("near duplicates", keep_one_of_each_group),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the documents of ``folder``, each written to the shared folder before the next."""
    out = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(folder, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
