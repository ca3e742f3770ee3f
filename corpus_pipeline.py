"""Turns raw documents into token ids for training: five stages, each over all that the stage before kept.

Each stage is a function of (spark, docs, tables_dir). Its result is written as Parquet and read again as the
next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcheck.llm import benchmark_leaks, bpe, files, personal_data, quality, queries, set_join
from panelcheck.llm.bit_filter import split_by_filter


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps documents that the quality classifier scores 0.3 or more."""
    files.ship_package(spark)
    return docs.filter(quality.quality_score(spark, queries.quality_model(spark, tables_dir), "text") >= 0.3)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of near copies; of repeated rows, one stays.

    Documents that are in no group stay, also those without words. A row is known by its doc_id and text together, as
    ids may be missing or repeated; a group keeps a row without a doc_id only if no other has one.

    A bit filter knows the rows that go or are repeated. Only those it may hold are joined, so most texts are not shuffled.
    """
    files.ship_package(spark)
    row = F.xxhash64("doc_id", "text")
    groups = set_join.similar_groups(docs.select(row.alias("doc_id"), "text")).groupBy(F.col("doc_id").alias("row"), "component_id").agg(F.count("*").alias("copies"))
    members = files.stored(groups.join(docs.select(row.alias("row"), "doc_id").distinct(), "row"), "members")
    first = files.stored(members.groupBy("component_id").agg(F.min_by("row", F.struct(F.isnull("doc_id"), "doc_id", "row")).alias("row")).select("row"), "first")
    others = members.join(first, "row", "left_anti").select("row").union(members.filter("copies > 1").select("row"))
    clear, unsure = split_by_filter(docs, row, others, "row")
    return clear.union(unsure.join(first, row == first["row"], "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item; only texts that a bit filter cannot clear are shuffled."""
    files.ship_package(spark)
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    digest, short = F.sha2("text", 256), F.xxhash64("text")
    leaks = benchmark_leaks.benchmark_matches(docs.select("text", digest.alias("digest"), short.alias("short")), items).select("digest", "short").distinct()
    clear, unsure = split_by_filter(docs, short, leaks, "short")
    return clear.union(unsure.join(leaks, digest == leaks["digest"], "left_anti"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data by its kind in brackets."""
    masked = personal_data.mask_personal_data(personal_data.find_personal_data(docs)).drop("spans")
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds the token ids of every text."""
    files.ship_package(spark)
    tokenizer = bpe.fit_tokenizer(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    return docs.withColumn("ids", tokenizer.encode("text"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table; the result is the last stage's, read from the shared folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = files.run_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
