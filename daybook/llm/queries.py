"""The operators of this package applied to whole tables."""

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import (bpe, crossentropy, infill, language, linededup, mixing, neighbours, quality, simhash, toxicity,
                         warc)
from daybook.llm.vector_groups import near_vector_groups
from daybook.operators.graph import landed
from daybook.session import run_folder
from daybook.sources.tables import table_path

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
LABELS_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(table_path(tables_dir, "documents"))


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(LABELS_SCHEMA).parquet(table_path(tables_dir, "labels"))


def fold(id_col: str, folds: int):
    """A fixed random fold of each id, 0 to ``folds - 1``."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; the model never sees the labels of fold 0 of 5."""
    docs = documents(spark, tables_dir)
    seen = labels(spark, tables_dir).where(fold("doc_id", 5) != 0)
    model = toxicity.fit(toxicity.labelled_sample(docs, seen))
    scored = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"),
                         toxicity.toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; the model never sees fold 2 of 4."""
    docs = documents(spark, tables_dir)
    model = language.fit(docs.where(fold("doc_id", 4) != 2))
    found = docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"),
                        language.language("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def ids_digest(ids: Column | str) -> Column:
    """SHA-256 of token ids written as little-endian 32-bit numbers."""
    @F.arrow_udf("string")
    def digest(column: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256(row.values.to_numpy().astype("<u4").tobytes()).hexdigest()
                         for row in column], pa.string())

    return digest(ids)


def vocabulary(folder: str | None = None) -> bytes:
    return bpe.read_vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests."""
    ranks = vocabulary()
    encoded = bpe.encode(documents(spark, tables_dir), ranks)
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), ids_digest("ids").alias("ids_sha256"),
                          F.sha2(bpe.decoded("ids", ranks).cast("binary"), 256).alias("decoded_sha256"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints lie within two bits of one another."""
    groups = simhash.near_groups(documents(spark, tables_dir), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"),
                         F.col("component").alias("component_id"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    sized = landed(documents(spark, tables_dir).select("doc_id", "source", mixing.word_count("text").alias("words")),
                   "document-sizes")
    return mixing.mix(sized, F.col("words")).select("row.doc_id", "size", "source_size", "target", "taken")


def embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema("vec_id BIGINT, embedding ARRAY<FLOAT>, label INT").parquet(table_path(tables_dir, "embeddings"))


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return neighbours.nearest(embeddings(spark, tables_dir), F.col("id") % 50 == 0, k=5)


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors with one label and a cosine of 0.93 or more."""
    return near_vector_groups(embeddings(spark, tables_dir), threshold=0.93)


def repeated_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the lines that nearly repeat an earlier line of any document."""
    docs = documents(spark, tables_dir)
    gone = linededup.repeated_lines(docs).groupBy("doc_id").agg(F.sort_array(F.collect_list("line")).alias("removed_lines"))
    lines = docs.select("doc_id", F.coalesce(F.size(F.split("text", "\n", -1)), F.lit(0)).alias("n_lines"))
    return lines.join(gone, "doc_id", "left").withColumn("removed_lines", F.coalesce("removed_lines", F.array().cast("array<int>")))


def target_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each document resembles those labelled as good, against all documents."""
    good = labels(spark, tables_dir).where("quality = 1").select("doc_id")
    scored = crossentropy.likeness(documents(spark, tables_dir), good)
    return scored.select("doc_id", F.col("characters").alias("n_tokens"), F.col("target").alias("target_loss"),
                         F.col("background").alias("background_loss"), (F.col("target") - F.col("background")).alias("score"))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to web archives, then found by the capture index and read back."""
    pages = spark.read.schema("page_id BIGINT, url STRING, html STRING").parquet(table_path(tables_dir, "pages"))
    folder = run_folder(spark, "archives")
    captures = warc.write_archives(warc.revisits(pages), folder, date="2025-01-01T00:00:00Z")
    blocks, directory = warc.build_index(captures)
    wanted = pages.select(warc.capture_keys("url", "page_id").alias("key"))
    return warc.read_records(warc.find_captures(wanted, blocks, directory), folder)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; the model never sees the labels of fold 1 of 3."""
    docs = documents(spark, tables_dir)
    seen = labels(spark, tables_dir).where(fold("doc_id", 3) != 1)
    model = quality.fit(quality.labelled_sample(docs, seen))
    scored = docs.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), quality.quality("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def infilled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle text and restored from it, as digests."""
    rows = infill.fill_in_middle(documents(spark, tables_dir))
    restored = infill.restored("output", "form")
    return rows.select("row.doc_id", F.col("tokens").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(restored.cast("binary"), 256).alias("restored_sha256"))
