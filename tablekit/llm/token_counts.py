"""Token counts of texts, with a cache of counts that outlives the run.

The cache is a Parquet table of (tokenizer, digest, n_tokens).  A text is
known by the digest of its content with white space normalised; a tokenizer
by the digest of its file.  Texts found in the cache cost a join, each other
distinct text is encoded once and its count appended for later runs.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.sources.storage import Files

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens bigint"

# Words whose counts a task remembers before it starts afresh.
REMEMBERED_WORDS = 300_000

_WORD = re.compile(r"[^ \t-\r]+")


def content_digest(text: Column) -> Column:
    """SHA-256 of a text with each run of white space as one space; null counts as empty."""
    plain = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\t-\r ]+", " "))
    return F.unhex(F.sha2(plain, 256))


@functools.lru_cache(maxsize=2)
def _tokenizer(definition: bytes):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_buffer(definition), {}


def count_texts(texts: list[str], definition: bytes) -> list[int]:
    """Tokens per text, without begin, end or other added tokens.

    White space separates tokens for good in the tokenizers that this module
    takes, so a text has as many tokens as its words have, and each distinct
    word needs encoding once.
    """
    tokenizer, counts = _tokenizer(definition)
    out = []
    for text in texts:
        words = _WORD.findall(text)
        if new := [w for w in set(words) if w not in counts]:
            encoded = tokenizer.encode_batch_fast(new, add_special_tokens=False)
            counts.update(zip(new, map(len, encoded)))
        out.append(sum(map(counts.__getitem__, words)))
        if len(counts) > REMEMBERED_WORDS:
            counts.clear()
    return out


def check_splits_at_space(definition: bytes) -> None:
    """Refuses a tokenizer whose tokens may hold or depend on white space."""
    tokenizer, _ = _tokenizer(definition)
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    if ids(" \n") or ids("one two,\tthree") != [i for word in ("one", "two,", "three") for i in ids(word)]:
        raise ValueError("the tokenizer keeps white space; its counts need whole texts")


def _count_misses(misses: DataFrame, definition: bytes, version: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = count_texts((v.as_py() or "" for v in batch.column("text")), definition)
            yield pa.RecordBatch.from_arrays(
                [pa.array([version] * len(counts), pa.string()), batch.column("digest"), pa.array(counts, pa.int64())],
                ["tokenizer", "digest", "n_tokens"],
            )
        _tokenizer(definition)[1].clear()  # the worker outlives the task

    return misses.mapInArrow(run, CACHE_SCHEMA)


def count_tokens(
    spark: SparkSession, docs: DataFrame, definition: bytes, cache: str, text: str = "text"
) -> DataFrame:
    """Replaces the texts of ``docs`` by their ``n_tokens``; texts are not sent along with the counts.

    ``definition`` is the content of a tokenizer file, ``cache`` the folder of
    the count table, made if absent.  Null and empty texts have 0 tokens.  All
    rows are kept, repeated ones too; a column called ``n_tokens`` is replaced.

    Appending is safe against lost tasks: files appear only when the write
    commits.  Two runs that append at once may both store a digest; readers
    take one count for each.
    """
    check_splits_at_space(definition)
    version = hashlib.sha256(definition).hexdigest()[:16]
    keyed = docs.withColumn("_digest", content_digest(F.col(text)))
    # One text for each digest; copies go before the shuffle.
    distinct = keyed.groupBy(F.col("_digest").alias("digest")).agg(F.first(F.col(text)).alias("text"))
    if Files(spark, cache).exists(f"{cache}/_SUCCESS"):
        known = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
        distinct = distinct.join(known, "digest", "left_anti")
    _count_misses(distinct.select("digest", "text"), definition, version).write.mode("append").parquet(cache)
    counts = (
        spark.read.schema(CACHE_SCHEMA).parquet(cache)
        .where(F.col("tokenizer") == version)
        .groupBy(F.col("digest").alias("_digest"))
        .agg(F.first("n_tokens").alias("n_tokens"))
    )
    return keyed.drop("n_tokens", text).join(counts, "_digest").drop("_digest")
