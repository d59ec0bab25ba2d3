"""Ready-made jobs over the tables ``documents`` and ``embeddings``, one for each operator.

Each takes the session and the folder of the Parquet tables, works on the whole table and
returns one row per document, piece or result, with digests in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlake.llm import bpe, codes, divergence, forest, language, lines, nearest, ngrams, packing, quality, secrets, sharding, simhash
from memberlake.tables import freeze, read_table, scratch_path

SHARDS = 24


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(parts: int) -> Column:
    """A fixed part of the documents, by the checksum of their number."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read_table(spark, tables, "documents")
    held_out = _remainder(4) == 2
    net = language.fit(docs.filter(~held_out))
    return language.identify(docs, net).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )


def document_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """Log probability of every document, from a model of four fifths of them."""
    docs = read_table(spark, tables, "documents")
    held_out = _remainder(5) == 1
    model = ngrams.fit(docs.filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), ngrams.score_of(model, "text").alias("found"))
    return scored.select(
        "doc_id", "held_out", "found.n_tokens", "found.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "found.base_score", "found.score",
    )


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents packed into sequences of at most 2048 tokens, sources mixed by their size."""
    pieces = packing.pack(read_table(spark, tables, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Group of near-duplicates of every document, by fingerprints of three-word shingles."""
    groups = simhash.near_duplicates(read_table(spark, tables, "documents"), shingle=3, bits=3)
    text = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", text.alias("fingerprint"), "component_id")


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the runs of lines that occur earlier in the table."""
    return lines.drop_repeated(read_table(spark, tables, "documents"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Places of secrets in every document."""
    found = secrets.find_secrets(read_table(spark, tables, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
    )


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's shard, for shards of near-equal bytes, and its place there."""
    rows = read_table(spark, tables, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), sharding.slot_of("doc_id", "text").alias("virtual_slot"),
    )
    placed = sharding.edit_map({}, sharding.slot_bytes(rows, slot="virtual_slot"), SHARDS)
    stored = sharding.store_map(spark, scratch_path(spark, "slot-map"), placed, version=1)
    found = sharding.place(
        rows, stored.withColumnRenamed("slot", "virtual_slot"), ["doc_id", "text_crc32"], slot="virtual_slot"
    )
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 vectors of the highest inner product with every twentieth vector."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_table(spark, tables, "embeddings").filter(finite)
    return nearest.search(
        vectors.select(F.col("vec_id").alias("id"), whole.alias("vector"), (F.col("vec_id") % 20 == 0).alias("query")), k=20
    )


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Measures of every document's text and whether it passes the quality rules."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = quality.judge(docs, measures=measures)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("doc_id", *measures, failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"))


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document encoded to tokens and decoded again."""
    path = tokenizer_file("byte_bpe_50k.json")
    docs = read_table(spark, tables, "documents").select("doc_id", bpe.encode("text", path).alias("ids"))
    decoded = docs.select("doc_id", "ids", bpe.decode("ids", path).alias("decoded"))
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "utf-8"), 256).alias("decoded_sha256"),
    )


def coded_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Code and coding error of every vector, and the error of all vectors of its label."""
    vectors = read_table(spark, tables, "embeddings")
    books = codes.fit(vectors)
    coded = vectors.select("vec_id", "label", codes.encode("embedding", books).alias("found")).select("vec_id", "label", "found.*")
    coded = freeze(coded.filter(F.col("code").isNotNull()), "codes")
    sums = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(sums, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")
    )


def source_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart."""
    return divergence.audit(read_table(spark, tables, "documents"))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Group of every document among those that share four fifths of their four-word shingles."""
    groups = forest.near_duplicates(read_table(spark, tables, "documents"), shingle=4, least=80)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS row, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), found AS (
    SELECT row, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
    SELECT lang, term FROM found GROUP BY lang, term HAVING count(DISTINCT row) >= 30
), counts AS (
    SELECT lang, source, term, count(*) AS n FROM found JOIN kept USING (lang, term) GROUP BY ALL
), groups AS (
    SELECT DISTINCT lang, source FROM docs
), sizes AS (
    SELECT lang, count(*) AS v FROM kept GROUP BY lang
), full_counts AS (
    SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS n, v
    FROM groups g JOIN kept k USING (lang) JOIN sizes USING (lang) LEFT JOIN counts c ON c.lang = g.lang AND c.source = g.source AND c.term = k.term
), shares AS (
    SELECT lang, source, term, n, 1 + (1000000000 * (n + 5)::HUGEINT) // (sum(n) OVER (PARTITION BY lang, source) + 5 * v) AS p
    FROM full_counts
), whole AS (
    SELECT lang, term, 1 + (1000000000 * (sum(n) + 5)) // (sum(sum(n)) OVER (PARTITION BY lang) + 5 * any_value(v)) AS q
    FROM full_counts GROUP BY lang, term
), pairs AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(d.value, 0) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source LEFT JOIN (
        SELECT x.lang, x.source, y.source AS other, sum(abs(x.p - y.p)) AS value
        FROM shares x JOIN shares y ON x.lang = y.lang AND x.term = y.term GROUP BY ALL
    ) d ON d.lang = a.lang AND d.source = a.source AND d.other = b.source
), terms AS (
    SELECT lang, source, 'term' AS part, term AS item, p - q AS value FROM shares JOIN whole USING (lang, term) WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value, (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM (SELECT * FROM pairs UNION ALL SELECT * FROM terms) QUALIFY part = 'pair' OR rank <= 50
"""
