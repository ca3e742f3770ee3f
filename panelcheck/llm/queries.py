"""Named text jobs: each takes a session and a folder of landed tables and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcheck.llm import benchmark_leaks, bpe, files, packing, page_text, personal_data, quality, repeated_text, set_join, token_links, url_filter

URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    files.ship_package(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to crawl each page's URL: the longest fitting host and path rule, else the trained model."""
    model = url_filter.fit_url_model(url_filter.labelled_urls(spark))
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"), model, URL_RULES)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail addresses, IP addresses, card and phone numbers and bank accounts in every document."""
    found = personal_data.find_personal_data(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in personal_data.BASE_KINDS]
    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(personal_data.span_text(base), 256).alias("base_sha256"), personal_data.span_text(F.col("spans")).alias("spans"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    tokenizer = bpe.fit_tokenizer(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    coded = docs.select("doc_id", tokenizer.round_trip("text").alias("coded")).select("doc_id", "coded.*")
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every crawled page, without site templates and markup."""
    texts = page_text.extract_text(_table(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def _held_out() -> Column:
    """A fifth of all documents, by their id, whose labels are never learned."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def quality_model(spark: SparkSession, tables_dir: str) -> quality.QualityModel:
    return quality.fit_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels").filter(~_held_out()))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep (0.3 or more)."""
    score = quality.quality_score(spark, quality_model(spark, tables_dir), "text")
    docs = _table(spark, tables_dir, "documents").select("doc_id", _held_out().alias("held_out"), score.alias("score"))
    return docs.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item and how similar the passage is."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return benchmark_leaks.benchmark_matches(docs, _table(spark, tables_dir, "benchmark"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to."""
    return set_join.similar_groups(_table(spark, tables_dir, "documents"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once in the corpus."""
    return repeated_text.remove_repeats(_table(spark, tables_dir, "documents")).drop("kept")


def linked_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer go together in every document."""
    docs, folder = _table(spark, tables_dir, "documents").select("doc_id", "text"), os.environ["TOKENIZER_DIR"]
    return token_links.link_tokens(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document's pieces in training sequences of 4,096 tokens."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    packed = packing.pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", end_id=1)
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
