"""Runnable jobs of the text operators over a folder of input tables.

Each job reads whole tables: ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality), ``pages`` (page_id, url), ``embeddings`` (vec_id, embedding) and ``benchmark``
(item_id, text).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm.line_labels import label_lines_of
from newsloom.llm.license_scan import license_labels, scan_licenses
from newsloom.llm.packing import pack_texts
from newsloom.llm.quality_model import fit_quality_model, in_held_out_fold, score_quality
from newsloom.llm.ranked_search import search_texts
from newsloom.llm.secret_scan import find_secrets, secret_digests
from newsloom.llm.sharding import deal_to_shards
from newsloom.llm.similar_texts import similar_texts
from newsloom.llm.trie_bpe import round_trip_digests
from newsloom.llm.url_templates import UrlRule, judge_urls
from newsloom.llm.vector_groups import group_vectors

URL_RULES = [
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
]


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def byte_vocabulary() -> str:
    """Path of the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups and links of documents whose sets of four-word shingles are 85 % alike or more."""
    return similar_texts(read(spark, folder, "documents"), words=4, percent=85, count_links=True)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page address, by rule or by its path template."""
    return judge_urls(read(spark, folder, "pages"), URL_RULES)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, with those that only few sources hold marked live."""
    return secret_digests(find_secrets(read(spark, folder, "documents")))


def vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more, and the one kept of each."""
    return group_vectors(read(spark, folder, "embeddings"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A place in a sequence of 2,048 tokens for every document."""
    return pack_texts(read(spark, folder, "documents"), byte_vocabulary())


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; one fold in five is never learnt from."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    labels = read(spark, folder, "labels").where(~in_held_out_fold())
    scores = score_quality(docs, fit_quality_model(docs, labels))
    return scores.select("doc_id", in_held_out_fold().alias("held_out"), "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    return round_trip_digests(read(spark, folder, "documents"), byte_vocabulary())


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with equal row counts over 24 shards."""
    placed = deal_to_shards(read(spark, folder, "documents"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def line_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are content rather than boilerplate, judged line by line."""
    return label_lines_of(read(spark, folder, "documents"), read(spark, folder, "labels"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that score highest for each benchmark item."""
    return search_texts(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every document, from fixed phrases and from notices like known ones."""
    return license_labels(scan_licenses(read(spark, folder, "documents")))
