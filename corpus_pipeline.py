"""Prepare a training corpus: filter, deduplicate, mask and pack the documents.

Each stage takes ``(spark, docs, sf_dir)`` and returns a table that the next one reads.
``sf_dir`` holds the other tables, such as the quality labels. All stages but the last keep
the columns of ``docs``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm.line_labels import fit_line_model, judge_lines
from newsloom.llm.packing import pack_texts
from newsloom.llm.quality_model import fit_quality_model, in_held_out_fold, score_quality
from newsloom.llm.queries import byte_vocabulary, read
from newsloom.llm.secret_scan import mask_secrets
from newsloom.llm.similar_texts import similar_texts
from newsloom.sources.storage import shared_folder


def whole_rows(docs: DataFrame) -> DataFrame:
    """Each row as one value, which stands for the row itself where ids repeat or are null.

    Its fields are numbered, so columns may have any names.
    """
    return docs.select(F.struct(*(_column(c).alias(f"c{i}") for i, c in enumerate(docs.columns))).alias("row"))


def _column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _field(docs: DataFrame, name: str) -> str:
    """Where a column of ``docs`` is found in its whole rows."""
    return f"row.c{docs.columns.index(name)}"


def _columns_of(docs: DataFrame) -> list[Column]:
    """The columns of ``docs``, taken from its whole rows."""
    return [F.col(_field(docs, c)).alias(c) for c in docs.columns]


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose lines are mostly content; null and empty texts go."""
    model = fit_line_model(docs, read(spark, sf_dir, "labels"))
    return judge_lines(whole_rows(docs), model, "row", _field(docs, "text")).where("kept").select(*_columns_of(docs))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality model scores 0.3 or more; a null text counts as empty.

    The model learns from the whole documents table: earlier stages have dropped most or
    all of the bad examples from ``docs``.
    """
    labels = read(spark, sf_dir, "labels").where(~in_held_out_fold())
    model = fit_quality_model(read(spark, sf_dir, "documents"), labels)
    return score_quality(whole_rows(docs), model, "row", _field(docs, "text")).where("score >= 0.3").select(*_columns_of(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones: the first by id, null ids last.

    The rows are written with a number of their own first, so that it stays the same
    however often they are read. Null and empty texts resemble nothing and stay.
    """
    path = f"{shared_folder(spark)}/numbered-{uuid.uuid4().hex}"
    whole_rows(docs).withColumn("number", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    rows = spark.read.parquet(path)
    doc_id = F.col(_field(docs, "doc_id"))
    place = F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), "number")
    groups = similar_texts(rows.select(place.alias("place"), F.col(_field(docs, "text")).alias("text")), "place")
    others = groups.where("component_id <> place").select("place.number")
    return rows.join(others, "number", "left_anti").select(*_columns_of(docs))


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep all documents, with a mask in place of every secret; null texts stay null."""
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and give every piece a place in a training sequence.

    A null or empty text is one piece, the end mark.
    """
    return pack_texts(docs, byte_vocabulary(), keep_tokens=True)


STAGES = [
    ("quality rules", drop_boilerplate),
    ("quality classifier", drop_low_quality),
    ("n-gram Jaccard join", drop_near_copies),
    ("secret scans", mask_credentials),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written before the next stage."""
    docs, folder = read(spark, sf_dir, "documents"), f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
