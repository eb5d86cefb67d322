"""Corpus pipeline: from raw documents to a tokenised training mix.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame.  Its result
is written before the next stage reads it, so a failed run resumes there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.byte_pairs import encode_texts, load_coder
from wattline.llm.mixing import mix_documents
from wattline.llm.ngram_join import near_duplicates
from wattline.llm.personal_data import fit_personal_data, mask_personal_data
from wattline.llm.quality import fit_quality, keep_good_texts
from wattline.llm.texts import stored


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return keep_good_texts(docs, *fit_quality(docs, labels))


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a distinct ``row_key`` for each row: its id or, where that
    is missing or not unique, a number above 2^62 made from id and text.  Of rows
    with the same id and text one stays."""
    own = F.col("doc_id").cast("bigint").alias("row_key")
    several = stored(docs.where("doc_id is not null").groupBy("doc_id").count()
                     .where("count > 1").select("doc_id"))
    unnamed = docs.where("doc_id is null")
    if several.isEmpty() and unnamed.isEmpty():
        return docs.select("*", own)
    made = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2) + F.lit(1 << 62)
    once = (unnamed.unionByName(docs.join(several, "doc_id", "left_semi"))
            .withColumn("row_key", made).dropDuplicates(["row_key"]))
    named = docs.where("doc_id is not null").join(several, "doc_id", "left_anti")
    return stored(named.select("*", own).unionByName(once))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest
    unique id or, if the group has none, any."""
    keyed = with_row_keys(docs)
    first = (near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text"))
             .where("doc_id = component_id").select(F.col("doc_id").alias("row_key")))
    return keyed.join(first, "row_key", "left_semi").select(docs.columns)


def mask_people(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    masked = mask_personal_data(docs, fit_personal_data(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics are balanced."""
    return mix_documents(docs).where("kept").select("row.*")


def tokenise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document left."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode_texts(docs, load_coder(path))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("personal data", mask_people),
    ("mixing", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a tables folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
