"""Language identification by the nearest centroid.

A text becomes a normalised TF-IDF vector of hashed byte trigrams.  Each
language has a few centroids, found by clustering its training vectors, so
that different styles or scripts of one language need not share one.  The
centroid with the highest cosine names the language; a text far from all of
them is rejected.  Cosines rise with the length of a text, so how far is too
far is learnt for each class of length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.sources.storage import job_dir

UNDETERMINED = "und"
# Hashed trigrams that a vector counts.
DIMENSIONS = 8_192
# Training documents of each language, at most (on average of the draw).
SAMPLE_PER_LANGUAGE = 1_000
CENTROIDS_PER_LANGUAGE = 4
_ROUNDS = 8
# Classes of length: a text has 2**class trigrams or more.
_CLASSES = 21
# Training documents of a language from which on its distances are learnt.
_ENOUGH = 50
# Texts counted together: as many as keep the count matrix small.
_TEXTS, _BYTES = 64, 1 << 20

# Lower-case letters; every other ASCII sign counts as space.
_LETTER = np.array([c | 32 if chr(c).isalpha() else 32 if c < 128 else c for c in range(256)], np.uint8)


def trigram_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Rows of trigram counts of the texts (no nulls), some texts at a time."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + _BYTES, "right")) - 1
        last = min(max(last, first + 1), first + _TEXTS, len(texts))
        counts = np.zeros((last - first) * DIMENSIONS, np.float32)
        # A text longer than a block is counted in pieces that overlap by two bytes.
        for low in range(int(offsets[first]), int(offsets[last]), _BYTES):
            part = _LETTER[data[low : min(low + _BYTES + 2, int(offsets[last]))]].astype(np.uint32)
            if len(part) < 3:
                continue
            code = (part[:-2] * np.uint32(0x9E3779B1)) ^ (part[1:-1] * np.uint32(0x85EBCA77)) ^ (part[2:] * np.uint32(0xC2B2AE3D))
            code = (code >> np.uint32(15)) % np.uint32(DIMENSIONS)
            at = np.arange(low, low + len(code))
            text = np.searchsorted(offsets[first : last + 1], at, "right") - 1 if last - first > 1 else np.zeros(len(at), np.int64)
            inside = at + 2 < offsets[first + 1 : last + 1][text]
            counts += np.bincount((text * DIMENSIONS + code)[inside], minlength=len(counts)).astype(np.float32)
        yield counts.reshape(last - first, DIMENSIONS)
        first = last


def vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Unit vectors; texts without trigrams stay zero."""
    weighted = np.log1p(counts) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)


def cluster(points: np.ndarray, k: int) -> np.ndarray:
    """Spherical k-means: unit centroids, each of the first ones far from those before it."""
    centroids = points.mean(axis=0, keepdims=True)
    for _ in range(min(k, len(points)) - 1):
        farthest = (points @ centroids.T).max(axis=1).argmin()
        centroids = np.vstack([centroids, points[farthest]])
    for _ in range(_ROUNDS):
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9)
        nearest = (points @ centroids.T).argmax(axis=1)
        used = np.unique(nearest)
        centroids = np.stack([points[nearest == c].mean(axis=0) for c in used])
    return centroids / np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9)


def length_class(counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(counts.sum(axis=1), 1)).astype(int), _CLASSES - 1)


def usual_bounds(texts: list[str], points: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """For each class of length, the cosine that texts of a language hardly ever fall below.

    Shorter classes are learnt from the beginnings of the texts.  Zero for
    languages with few texts, whose centroids are the texts themselves.
    """
    bounds = np.zeros(_CLASSES, np.float32)
    if len(texts) < _ENOUGH:
        return bounds
    near: list[list[float]] = [[] for _ in bounds]
    for k in range(3, _CLASSES):
        cut = [t[: 3 << (k - 1)] for t in texts if len(t) >= 1 << k]
        for counts in trigram_counts(pa.array(cut, pa.string())):
            for c, cosine in zip(length_class(counts), (vectors(counts, idf) @ points.T).max(axis=1)):
                near[c].append(cosine)
    for c, cosines in enumerate(near):
        if len(cosines) >= _ENOUGH // 5:
            bounds[c] = min(np.median(cosines) / 3, np.quantile(cosines, 0.01))
        elif c:
            bounds[c] = bounds[c - 1]
    return bounds


@dataclass(frozen=True)
class Centroids:
    """``bounds``: for each centroid and class of length, the lowest usual cosine."""

    languages: list[str]
    points: np.ndarray
    idf: np.ndarray
    bounds: np.ndarray


def fit(spark: SparkSession, docs: DataFrame, seed: int = 11) -> Centroids:
    """Learns centroids from ``docs`` (doc_id, text, lang); null texts and languages are left out.

    About ``SAMPLE_PER_LANGUAGE`` documents of each language are drawn by a
    hash of their ids.  The model's size depends on the number of languages only.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return Centroids([], np.zeros((0, DIMENSIONS), np.float32), np.ones(DIMENSIONS, np.float32), np.zeros((0, _CLASSES)))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 11) / F.lit(float(1 << 53))
    shares = F.create_map(*[F.lit(v) for lang, n in sizes.items() for v in (lang, SAMPLE_PER_LANGUAGE / n)])
    folder = f"{job_dir(spark, 'language')}/sample"
    known.where(draw < shares[F.col("lang")]).select("lang", "text").write.parquet(folder)
    sample = spark.read.parquet(folder)

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = np.zeros(DIMENSIONS, np.int64), 0
        for batch in batches:
            for counts in trigram_counts(batch.column("text").cast(pa.string())):
                held, n = held + (counts > 0).sum(axis=0), n + len(counts)
        yield pa.RecordBatch.from_arrays([pa.array(range(DIMENSIONS + 1)), pa.array([*held.tolist(), n])], ["i", "n"])

    rows = sample.select("text").mapInArrow(presence, "i bigint, n bigint").groupBy("i").agg(F.sum("n").alias("n"))
    held = np.zeros(DIMENSIONS + 1)
    for r in rows.collect():
        held[r["i"]] = r["n"]
    idf = (np.log((held[-1] + 1) / (held[:-1] + 1)) + 1).astype(np.float32)

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("text")  # the order of rows must not change what is learnt
        texts = pa.array(group["text"], pa.string())
        found = cluster(np.vstack([vectors(c, idf) for c in trigram_counts(texts)]), CENTROIDS_PER_LANGUAGE)
        bounds = usual_bounds(group["text"].tolist(), found, idf).tolist()
        return pd.DataFrame({"lang": group["lang"].iloc[0], "point": [p.tolist() for p in found], "bounds": [bounds] * len(found)})

    learnt = sample.groupBy("lang").applyInPandas(learn, "lang string, point array<float>, bounds array<float>").orderBy("lang").collect()
    points, bounds = (np.array([r[c] for r in learnt], np.float32) for c in ("point", "bounds"))
    return Centroids([r["lang"] for r in learnt], points, idf, bounds)


def identify(docs: DataFrame, model: Centroids, reject_below: float = 0.05, text: str = "text") -> DataFrame:
    """Adds ``lang_pred``, ``score`` (cosine with the nearest centroid) and ``rejected``.

    Texts that are null or have no letter are ``und`` with score 0.  They are
    rejected, as are texts whose score is under ``reject_below`` or unusually low
    for the language and their length.  All rows and other columns are kept; columns with the names of the new ones are replaced.
    """
    docs = docs.drop("lang_pred", "score", "rejected", "_lettered").withColumn(
        "_lettered", F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    )
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(at).cast(pa.string()), "")
            best, cosine, least = [], [], []
            for counts in trigram_counts(texts):
                likeness = vectors(counts, model.idf) @ model.points.T if model.languages else np.zeros((len(counts), 1))
                best.append(likeness.argmax(axis=1))
                least.append(model.bounds[best[-1], length_class(counts)] if model.languages else np.zeros(len(counts)))
                cosine.append(np.clip(likeness.max(axis=1), 0, 1))
            best, cosine, least = (np.concatenate(x) if x else np.zeros(0) for x in (best, cosine, least))
            lettered = batch.column("_lettered").to_numpy(zero_copy_only=False) & bool(model.languages)
            names = [model.languages[int(b)] if ok else UNDETERMINED for b, ok in zip(best, lettered)]
            cosine = np.where(lettered, cosine, 0.0).astype(float)
            new = [pa.array(names, pa.string()), pa.array(cosine), pa.array(~lettered | (cosine < np.maximum(least, reject_below)))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, "lang_pred", "score", "rejected"])

    schema = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0), "rejected": F.lit(False)}).schema
    return docs.mapInArrow(run, schema).drop("_lettered")
