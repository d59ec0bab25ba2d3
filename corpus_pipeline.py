"""From raw documents to packed training sequences, stage by stage.

Each stage reads the table that the stage before it wrote. All but the last return documents
with the columns they came with; a text that changes gets a new ``n_chars``.

Python workers hold whole batches of rows, and texts can be long, so ``run`` limits the size of
batches until it is done. A stage that is called by itself limits it for the whole session, since its
result is only worked out when it is read. No result depends on this size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlake.llm import language, lines, packing, secrets, simhash
from memberlake.llm.batches import small_batches
from memberlake.llm.queries import tokenizer_file
from memberlake.tables import freeze, read_table

# A document stays if its language is at least this certain.
LEAST_CERTAIN = 0.4
BATCH_BYTES = 4 << 20


def _small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def _resized(docs: DataFrame, columns: list[str]) -> DataFrame:
    size = {"n_chars": F.length("text").cast("long")} if "n_chars" in columns else {}
    return docs.withColumns(size).select(*columns) if size else docs.select(*columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in one of the labelled languages; texts without letters go."""
    _small_batches(spark)
    found = language.identify(docs, language.fit(docs))
    return found.filter((F.col("lang_pred") != "und") & (F.col("lang_score") >= LEAST_CERTAIN)).select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages that occur earlier; documents of which nothing is left go."""
    _small_batches(spark)
    found = lines.drop_repeated(docs)
    return _resized(found.filter((F.col("runs_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")), docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one of rows that are equal."""
    _small_batches(spark)
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    groups = simhash.near_duplicates(keyed, doc_id="_key", shingle=3, bits=3)
    first = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("_first"))
    return keyed.join(first, F.col("_key") == F.col("_first"), "left_semi").dropDuplicates(["_key"]).select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in place of every secret; all documents stay."""
    return _resized(secrets.redact(docs), docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences with every source in its share.

    Workers of earlier stages may still hold memory, so those of this one get by with less.
    """
    _small_batches(spark)
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"), lean=True)


STAGES = [
    ("language", known_language),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    with small_batches(spark, BATCH_BYTES):
        for name, stage in STAGES:
            docs = freeze(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
