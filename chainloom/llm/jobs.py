"""Corpus jobs: each reads the tables of a folder and returns one DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.llm import alignment, copies, language, nearest, packing, personal, pieces, quality, ranking, secrets, similar
from chainloom.llm.text import spans_text


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "documents")


def _of_kind(spans: str, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the plain kinds, a digest of their spans, and all spans."""
    base = ("assign", "access", "hex")
    found = secrets.find_secrets(_documents(spark, folder))
    return found.select(
        "doc_id",
        *(F.size(_of_kind("secrets", k)).cast("long").alias(f"n_{k}") for k in base),
        F.sha2(spans_text(F.filter("secrets", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        spans_text(F.col("secrets")).alias("spans"),
    )


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures of every document and whether the rules keep it."""
    return quality.judge(_documents(spark, folder))


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document: their count, their digest and the digest of the decoded text."""
    encoded = pieces.encode_documents(_documents(spark, folder))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def find_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the copy of its text that stays and the number of copies."""
    return copies.mark_copies(_documents(spark, folder))


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document: four-word shingles, 85 % in common."""
    return similar.near_duplicates(_documents(spark, folder), shingle_words=4, percent=85)


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in sequences of 1024 tokens, similar documents side by side."""
    return packing.pack(_documents(spark, folder))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that three quarters of the labelled ones teach.

    ``held_out`` marks the quarter that it never sees.
    """
    docs = _documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.learn(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the plain kinds, a digest of their spans, and all spans."""
    found = personal.find_personal_data(_documents(spark, folder))
    return found.select(
        "doc_id",
        *(F.size(_of_kind("spans", k)).cast("long").alias(f"n_{k}") for k in personal.BASE),
        F.sha2(spans_text(F.filter("spans", lambda s: s["kind"].isin(*personal.BASE))), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"),
    )


def find_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five most similar embeddings of every fiftieth one, by exact inner products of rounded components."""
    rows = _table(spark, folder, "embeddings").withColumn("vector", nearest.quantised(F.col("embedding")))
    return nearest.nearest(rows, F.col("vec_id") % 50 == 0, k=5)


def rank_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents closest to each benchmark item, which may have leaked it."""
    return ranking.rank(_documents(spark, folder), _table(spark, folder, "benchmark"), k=20)


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies lie on each other in every document."""
    return alignment.align_documents(_documents(spark, folder))
