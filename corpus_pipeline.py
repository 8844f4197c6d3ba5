"""From raw documents to token ids, in stages that each write their result.

``run(spark, tables_dir)`` reads the table ``documents`` and applies ``STAGES``
in order. Every stage reads what the one before it wrote, so a lost executor
costs at most one stage. All stages but the last return the columns of
``documents``; the last returns token counts and ids.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import bpe, linededup, mixing, simhash, toxicity
from daybook.llm.queries import documents, labels, vocabulary
from daybook.operators.graph import landed


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents scored as toxic go; all others stay as they are."""
    sample = toxicity.labelled_sample(documents(spark, tables_dir), labels(spark, tables_dir))
    return docs.where(toxicity.toxicity("text", toxicity.fit(sample)) < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lines that nearly repeat an earlier line go; every document stays."""
    shorter = linededup.without_lines(docs, landed(linededup.repeated_lines(docs), "repeated-lines"))
    return shorter.withColumn("n_chars", F.length("text").cast("bigint"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of documents with near fingerprints the smallest id stays."""
    groups = simhash.near_groups(docs, shingle_words=3, max_bits=2)
    copies = groups.where("doc_id != component").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them; one that is cut stays whole if at least half is taken."""
    mixed = mixing.mix(docs, mixing.word_count("text"))
    times = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(F.lit(0)).cast("int")
    return mixed.select("row", F.explode(F.array_repeat(F.lit(0), times))).select("row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """(doc_id, n_tokens, ids) of every document."""
    return bpe.encode(docs, vocabulary()).select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-copy dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = landed(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
