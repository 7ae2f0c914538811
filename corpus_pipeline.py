"""Prepares the training corpus from the raw documents, stage by stage.

Each stage takes the documents that the one before it kept, stored as a table,
and returns its own.  All stages but the last keep the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm import byte_bpe, jobs, language, mixing, near_texts, toxicity
from tablekit.sources.storage import job_dir
from tablekit.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents whose toxicity is 0.7 or more.

    Null and empty texts are not toxic.  If nothing is labelled, all stay.
    """
    lexicon = toxicity.fit(spark, docs, read_table(spark, sf_dir, "labels"))
    scored = toxicity.score(docs, lexicon, out="_toxicity")
    return scored.where(F.col("_toxicity") < toxicity.TOXIC_FROM).select(docs.columns)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents without letters and those far from every known language.

    Documents keep the language they came with.  If no language is known, all stay.
    """
    model = language.fit(spark, docs)
    if not model.languages:
        return docs
    # New names, as the documents may have columns called like the result's.
    found = language.identify(docs.toDF(*(f"_{c}" for c in docs.columns)), model, text="_text")
    return found.where(~F.col("rejected")).select(*(F.col(f"_{c}").alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates, the one with the smallest id.

    Of rows that repeat both id and text one stays.  Rows without an id are
    compared with none and all stay.
    """
    others = near_texts.near_duplicates(spark, docs).where(~F.col("kept")).select("doc_id").distinct()
    kept = docs.join(others, "doc_id", "left_anti")
    text = F.sha2("text", 256)
    repeated = docs.where("doc_id is not null").groupBy("doc_id", text.alias("_text")).count().where("count > 1")
    repeated = repeated.select("doc_id").distinct()
    # Texts are only shuffled for ids that occur again.
    once = kept.join(repeated, "doc_id", "left_anti").select(docs.columns)
    again = kept.join(repeated, "doc_id", "left_semi").withColumn("_text", text).dropDuplicates(["doc_id", "_text"])
    return once.unionByName(again.select(docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that each source gets its share of words.

    A document that the mix takes twice appears in two rows.  Rows without
    doc_id are not taken, as the mix is stated by document.
    """
    mixed = mixing.mix(spark, docs, jobs.document_quality(spark, sf_dir))
    copies = mixed.groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    taken = docs.join(copies.where("_copies > 0"), "doc_id")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every row, as stored for training; null texts have none."""
    ranks = byte_bpe.read_file(spark, jobs.tokenizer_file("byte_bpe_50k.tiktoken"))
    encoded = byte_bpe.encode(docs.select("doc_id", "lang", "source", "text"), ranks, keep_text=False)
    return encoded.select("doc_id", "lang", "source", byte_bpe.n_tokens().alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents; each result is stored before the next stage reads it."""
    folder = job_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
