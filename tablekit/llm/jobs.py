"""The corpus operators applied to the tables of a dataset folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm import byte_bpe, language, main_text, mixing, near_texts, near_vectors, neighbours, phrases, token_counts, top_k, toxicity, word_model
from tablekit.sources.storage import job_dir
from tablekit.sources.tables import read_table

# Longest text, in tokens, that fits a training sequence.
SEQUENCE_TOKENS = 2_048


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


def fold_of(doc_id: Column, folds: int) -> Column:
    """Which of ``folds`` equal parts a document belongs to."""
    return F.crc32(doc_id.cast("string")) % folds


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sampling weight of labelled documents: good ones count four times as much as poor ones."""
    labels = read_table(spark, sf_dir, "labels")
    return labels.where("quality is not null").select(
        "doc_id", F.when(F.col("quality") == 1, 2.0).otherwise(0.5).alias("quality")
    )


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    docs = read_table(spark, sf_dir, "documents")
    mixed = mixing.mix(spark, docs, document_quality(spark, sf_dir))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labelled ones."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = fold_of(F.col("doc_id"), 3) == 1
    lexicon = toxicity.fit(spark, docs, read_table(spark, sf_dir, "labels").where(~held_out))
    scored = toxicity.score(docs, lexicon, out="score")
    predicted = (F.col("score") >= toxicity.TOXIC_FROM).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = fold_of(F.col("doc_id"), 4) == 2
    model = language.fit(spark, docs.where(~held_out))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings of one label that are almost the same."""
    return near_vectors.near_duplicates(spark, read_table(spark, sf_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share most of their five-word passages."""
    return near_texts.near_duplicates(spark, read_table(spark, sf_dir, "documents"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten embeddings with the highest inner product for every hundredth one,
    in steps of 1/1024."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    rows = read_table(spark, sf_dir, "embeddings").where(F.forall("embedding", finite))
    rows = rows.select(F.col("vec_id").alias("id"), vector.alias("vector"))
    found = top_k.top_k(rows, rows.where("id % 100 = 0"), 10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    return main_text.extract(pages).withColumn("n_chars", F.length("text").cast("long"))


def document_token_counts(spark: SparkSession, sf_dir: str, cache: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed one training sequence.

    ``cache`` names the table of known counts; without one the run starts its own.
    """
    docs = read_table(spark, sf_dir, "documents")
    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    definition = byte_bpe.read_file(spark, tokenizer_file("word_bpe_49k.json"))
    counted = token_counts.count_tokens(spark, sized, definition, cache or f"{job_dir(spark, 'token_counts')}/cache")
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document, learnt from nine tenths of them."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = fold_of(F.col("doc_id"), 10) == 0
    model, counts = word_model.fit(spark, docs.where(~held_out))
    scored = word_model.score(spark, docs, model, counts)
    tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", tokens, "base_score", "score")


def tokenized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of every document and the bytes they decode to, as digests."""
    ranks = byte_bpe.read_file(spark, tokenizer_file("byte_bpe_50k.tiktoken"))
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    encoded = byte_bpe.encode(docs, ranks, keep_text=False).select(
        "doc_id", "ids", byte_bpe.n_tokens().alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256")
    )
    decoded = byte_bpe.decode(encoded, ranks)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten embeddings found nearest to every hundredth one, by Euclidean distance."""
    rows = read_table(spark, sf_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = neighbours.nearest(spark, rows, rows.where("id % 100 = 0"), 10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def language_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of every language."""
    return phrases.collocations(spark, read_table(spark, sf_dir, "documents"))
