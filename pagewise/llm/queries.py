"""The operators of this package applied to the tables of a folder.

Every function takes a session and the folder that holds the tables as
``<name>.parquet``, and returns one result over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.llm import mixing, neighbours, packing, pseudonyms, quality, shards, simhash, urls, warc
from pagewise.session import materialize

#: Replace this key to get pseudonyms that nobody else can link.
PSEUDONYM_KEY = "pagewise"
SHARD_COUNT = 40
#: Host, beginning of the path, verdict.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]
VECTOR_FACTOR, QUERY_STEP, TOP = 64, 20, 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_dir() -> str:
    """The folder with the vocabulary files."""
    return os.environ["TOKENIZER_DIR"]


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1,024 tokens."""
    pieces = packing.pack_documents(table(spark, folder, "documents"), tokenizer_dir())
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages as read back from WARC archives, equal contents stored once."""
    return warc.archived_pages(table(spark, folder, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms of the same format."""
    return pseudonyms.pseudonymise(table(spark, folder, "documents"), PSEUDONYM_KEY)


def mixing_plan(spark: SparkSession, folder: str) -> DataFrame:
    """How often and in which block each document is read for a tempered mix."""
    return mixing.Mix(table(spark, folder, "documents")).plan()


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of each document and whether it is kept."""
    return quality.QualityModel(table(spark, folder, "documents"), table(spark, folder, "labels")).judgements()


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document; equal texts share a shard."""
    docs = table(spark, folder, "documents")
    rows = docs.select(F.col("doc_id").alias("id"), F.md5(F.coalesce("text", F.lit(""))).alias("group"),
                       (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
                       F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return shards.assign_shards(materialize(rows), SHARD_COUNT).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of every 20th vector with all others."""
    vectors = neighbours.scaled_vectors(table(spark, folder, "embeddings"), VECTOR_FACTOR)
    return neighbours.top_products(vectors, F.col("vec_id") % QUERY_STEP == 0, TOP)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of each document and the group of near duplicates it is in."""
    groups = simhash.near_duplicates(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
                         "component_id")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host and path of each page, the rule that decides on it and its verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(table(spark, folder, "pages"), rules).select("page_id", "host", "path", "rule", "verdict")
