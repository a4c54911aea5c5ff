"""Token counts per source, language and tokenizer, kept up to date by deltas.

A batch of changes never recounts the corpus. A new text adds its tokens, a
deleted one takes back what it had added, and a revised one does both. These
signed rows are stored with the batch; totals are their sums. A batch that
was committed before is skipped, so a feed can be replayed after a failure.

A ledger's folder holds the tables ``deltas``, ``totals`` and ``commits``.
The first two are divided by attempt at a batch; the last names the attempt
that counts for each batch. An attempt that never got to its commit is not
read. Texts are counted where they are read, and only counts are shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.llm.byte_pairs import byte_tokenizer
from chainloom.llm.text import whole_text

#: Tokenizer versions counted by default: rank files in TOKENIZER_DIR.
TOKENIZERS = ("byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken")
GROUP = ("source", "lang", "tokenizer")
COMMITS = "batch string, attempt string"
TOTALS = "source string, lang string, tokenizer string, docs long, tokens long, attempt string"


class TokenTotals:
    """The ledger in one folder of shared storage; one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str, tokenizers: tuple[str, ...] = TOKENIZERS, tokenizer_dir: str | None = None):
        self.spark, self.folder, self.tokenizers, self.tokenizer_dir = spark, folder.rstrip("/"), tokenizers, tokenizer_dir
        for name in ("commits", "deltas", "totals"):
            spark.createDataFrame([], COMMITS).write.mode("ignore").parquet(f"{self.folder}/{name}")

    def _commits(self) -> DataFrame:
        """One attempt for each committed batch."""
        return self.spark.read.schema(COMMITS).parquet(f"{self.folder}/commits").groupBy("batch").agg(F.min("attempt").alias("attempt"))

    def _read(self, name: str, schema: str) -> DataFrame:
        """The committed rows of a table."""
        rows = self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")
        return rows.join(self._commits().select("attempt"), "attempt", "left_semi").drop("attempt")

    def _counts(self) -> Column:
        """The text's tokens by each tokenizer, as an array in their order."""
        names, folder = self.tokenizers, self.tokenizer_dir

        @F.pandas_udf("array<long>")
        def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            tokenizers = [byte_tokenizer(folder, n) for n in names]
            for batch in batches:
                yield pd.Series([[len(t.encode(text)) for t in tokenizers] for text in batch], dtype=object)

        return count(whole_text())

    def apply(self, batch: str, changes: DataFrame) -> bool:
        """Commit a batch of changes; false if it was committed before.

        ``changes`` has ``doc_id``, ``text``, ``source``, ``lang`` and
        ``deleted``. A row that is not deleted inserts its document or
        replaces what the ledger has of it. Deleting an unknown document
        changes nothing. Of several rows of one document, a deletion wins,
        then the text with the greatest SHA-256. A null text has no tokens;
        null sources and languages are groups of their own; an empty batch is
        committed too.
        """
        if not self._commits().where(F.col("batch") == batch).isEmpty():
            return False
        deleted = F.coalesce("deleted", F.lit(False))
        rank = F.struct(deleted.alias("deleted"), F.sha2(whole_text(), 256).alias("sha"), "source", "lang")
        counted = changes.select("doc_id", rank.alias("rank"), F.when(~deleted, self._counts()).alias("tokens"))
        latest = counted.groupBy("doc_id").agg(F.max_by("tokens", "rank").alias("tokens"), F.max("rank").alias("rank")).where("NOT rank.deleted")
        pairs = F.arrays_zip(F.array(*map(F.lit, self.tokenizers)).alias("tokenizer"), F.col("tokens"))
        added = latest.select("doc_id", "rank.source", "rank.lang", F.inline(pairs)).withColumn("docs", F.lit(1).cast("long"))

        schema = f"doc_id {changes.schema['doc_id'].dataType.simpleString()}, source string, lang string, tokenizer string, tokens long, docs long, attempt string"
        before = self._read("deltas", schema).join(changes.select("doc_id").distinct(), "doc_id", "left_semi")
        standing = before.groupBy("doc_id", *GROUP).agg(F.sum("tokens").alias("tokens"), F.sum("docs").alias("docs")).where("docs != 0")
        taken = standing.withColumns({"tokens": -F.col("tokens"), "docs": -F.col("docs")})
        attempt = uuid.uuid4().hex
        added.unionByName(taken).write.parquet(f"{self.folder}/deltas/attempt={attempt}")
        own = self.spark.read.schema(schema).parquet(f"{self.folder}/deltas/attempt={attempt}")
        own.groupBy(*GROUP).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).write.parquet(f"{self.folder}/totals/attempt={attempt}")
        self.spark.createDataFrame([(batch, attempt)], COMMITS).write.mode("append").parquet(f"{self.folder}/commits")
        return True

    def totals(self) -> DataFrame:
        """``source``, ``lang``, ``tokenizer``, ``docs`` and ``tokens`` after all committed batches."""
        each = self._read("totals", TOTALS).groupBy(*GROUP)
        return each.agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).where("docs != 0")
