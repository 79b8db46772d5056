"""Prepares a documents table for training: from raw texts to token ids with their place in training order.

Each stage takes what the one before it kept. Stages are stored between each other, so a lost
executor costs only work of the current stage.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm.bpe import encode_documents, load_model
from orchard.llm.components import free_name, shared_folder
from orchard.llm.jaccard import similar_documents
from orchard.llm.language import UNDETERMINED, identify_languages, learn_languages
from orchard.llm.mixing import training_order
from orchard.llm.secrets import redact_secrets

#: Texts go to Python workers in batches of about this many bytes, so that long ones don't fill an executor.
BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Ids made for documents without one start here.
_MADE_IDS = 1 << 62


def _bound_batches(spark: SparkSession) -> None:
    """Set the session's limit on the bytes of a batch to BATCH_BYTES, unless it has one of its own."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))


def keep_identified(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Set lang to the identified language; documents without any, such as empty ones, go.

    If no document has a lang, nothing tells languages apart, and all texts with letters stay as they are.
    """
    _bound_batches(spark)
    network = learn_languages(docs)
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    lang, score = free_name(docs, "found_lang"), free_name(docs, "found_score")
    found = identify_languages(docs, network, lang, score).where(F.col(lang) != UNDETERMINED)
    return found.withColumn("lang", F.col(lang)).select(*docs.columns)


def _with_text_id(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a number for each different doc_id and text: doc_id itself where that has one text only.

    Numbers made for the others, and for texts without doc_id, come after usual ids.
    """
    text = F.xxhash64("text")
    several = docs.groupBy("doc_id").agg(F.min(text).alias("a"), F.max(text).alias("b")).where("doc_id is not null and a != b")
    made = F.xxhash64("doc_id", "text").bitwiseAND(F.lit(_MADE_IDS - 1)).bitwiseOR(F.lit(_MADE_IDS))
    if several.isEmpty():
        return docs.withColumn(name, F.coalesce(F.col("doc_id").cast("long"), made))
    shared = free_name(docs, "shared_id")
    rows = docs.join(several.select(F.col("doc_id").alias(shared)), F.col("doc_id") == F.col(shared), "left")
    return rows.withColumn(name, F.when(F.col(shared).isNull(), F.col("doc_id").cast("long"))).withColumn(name, F.coalesce(name, made)).drop(shared)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of each group of near-duplicates (five-word runs, similarity 0.8) the document with the smallest doc_id stays.

    Different texts that share a doc_id, or have none, are compared each for itself, and come after
    documents with an id of their own. Of rows with equal doc_id and text one stays.
    """
    _bound_batches(spark)
    known = _with_text_id(docs, own := free_name(docs, "text_id"))
    others = similar_documents(known.select(F.col(own).alias("doc_id"), "text"), n=5, percent=80)
    others = others.where("component_id < doc_id").select(F.col("doc_id").alias(own))
    return known.join(others, own, "left_anti").dropDuplicates([own]).select(*docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Secrets are replaced by a mark; all documents stay."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def order_for_training(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents as often as the mix of sources uses them, in the order of training."""
    return training_order(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def _place(docs: DataFrame) -> Column:
    """Numbers that rise in the order in which the rows of ``docs`` were stored.

    Spark reads files by size, so the order comes from their names (20 bits for the part, 13
    for its files) and the row in the file (30 bits). Rows that are not in files count as they stand.
    """
    try:
        docs.select("_metadata.file_name", "_metadata.row_index")
    except AnalysisException:
        return F.monotonically_increasing_id()
    number = lambda pattern: F.coalesce(F.regexp_extract(F.col("_metadata.file_name"), pattern, 1).try_cast("long"), F.lit(0))
    return F.shiftleft(number(r"^part-(\d+)"), 43) + F.shiftleft(number(r"-c(\d+)\."), 30) + F.col("_metadata.row_index")


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of each document: doc_id, ids and position, by which the rows are in training order."""
    _bound_batches(spark)
    return encode_documents(docs, load_model(), _place(docs))


STAGES = [
    ("identify languages", keep_identified),
    ("drop near-duplicates", keep_one_of_similar),
    ("remove secrets", remove_secrets),
    ("mix sources", order_for_training),
    ("encode", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table in the folder ``tables``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
