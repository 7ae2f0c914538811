"""Toxicity scores from a weighted lexicon.

Texts are folded first, so that look-alike letters, accents and digits written
for letters compare equal.  An Aho-Corasick automaton then finds every term of
the lexicon in one pass, whole words as well as stems of inflected words.
Exception phrases take back the weight of the term they hold.  The sum of
weights is divided by the number of words and scaled to 0..1.

``fit`` learns terms, weights, exceptions and scale from labelled documents.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.near_texts import ngram_sets
from tablekit.sources.storage import job_dir

# Labelled documents of each class that ``fit`` learns from, at most.
SAMPLE_PER_CLASS = 5_000
# Stems are word beginnings of these lengths.
STEM_LENGTHS = range(4, 9)
TOXIC_FROM = 0.7

# Letters of other scripts that look like a Latin letter.
LOOK_ALIKES = {
    "а": "a", "в": "b", "е": "e", "ё": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c",
    "т": "t", "у": "y", "х": "x", "ѕ": "s", "і": "i", "ј": "j", "ԁ": "d", "ԛ": "q", "ԝ": "w", "һ": "h",
    "α": "a", "β": "b", "ε": "e", "η": "n", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t",
    "υ": "u", "χ": "x", "ω": "w", "ı": "i", "ɡ": "g", "ɑ": "a", "ß": "s",
}
# Digits and signs written for letters.  1 may stand for i or l, so both count as i.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "l": "i"}


def _folding() -> dict[int, str]:
    table = {c: " " for c in range(128) if not chr(c).isalnum()}
    table |= {c: " " for c in [0xA0, 0xA1, 0xAB, 0xBB, 0xBF, *range(0x2000, 0x2070)]}
    for c in [*range(0xC0, 0x250), *range(0x1E00, 0x1F00), *range(0xFF01, 0xFF5F)]:
        table[c] = unicodedata.normalize("NFKD", chr(c))[0]
    table |= {c: "" for c in [0xAD, *range(0x300, 0x370), *range(0x200B, 0x2010), 0xFEFF]}
    same = LOOK_ALIKES | SUBSTITUTES
    table |= {ord(c): to for c, to in same.items()}
    return {c: same.get(to.lower(), to.lower()) for c, to in table.items()}


_FOLDING = _folding()


def fold(text: str | None) -> str:
    """Lower-case words, each between single spaces, look-alikes made equal.

    Punctuation and line breaks count as space, so phrases are found across them.
    """
    return " ".join(["", *(text or "").lower().translate(_FOLDING).split(), ""])


@dataclass(frozen=True)
class Lexicon:
    """``weights``: folded term -> weight.  A term starts with a space; one
    that also ends with a space is a whole word or phrase, else a stem.
    ``exceptions``: folded phrase -> weight it takes back.  ``cut``: weight
    per word at which a text counts as toxic."""

    weights: dict[str, float]
    exceptions: dict[str, float]
    cut: float

    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        values = Counter(self.weights)
        values.subtract(self.exceptions)
        for term, value in values.items():
            found.add_word(term, value)
        if found:
            found.make_automaton()
        return found

    def score(self, density: float) -> float:
        """0 without a match, 0.7 at the cut, towards 1 beyond."""
        return density / (density + self.cut * (1 / TOXIC_FROM - 1)) if density > 0 else 0.0


def density(folded: str, automaton) -> float:
    """Weight of all matches for each word of the text."""
    if not automaton:
        return 0.0
    total = sum(value for _, value in automaton.iter(folded))
    return max(0.0, total) / max(1, folded.count(" ") - 1) if total else 0.0


def _document_terms(words: set[str]) -> set[str]:
    stems = {f" {w[:n]}" for w in words for n in STEM_LENGTHS if len(w) > n}
    return stems | {f" {w} " for w in words}


def _without_copies(sample: DataFrame) -> DataFrame:
    """Leaves one of nearly equal texts, which would make their rare words look
    telling.  Texts that share 80% of their passages have the same smallest hash
    of a passage under one of three hash functions in 99 of 100 cases."""
    multipliers = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = ngram_sets(pc.fill_null(batch.column("text"), ""), 5)
            least = np.array([(g[:, None] * multipliers).min(axis=0) if len(g) else np.zeros(3, np.uint64) for g in sets])
            marks = [pa.array(m) for m in least.reshape(-1, 3).T.copy().view(np.int64)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *marks], [*batch.schema.names, "m0", "m1", "m2"])

    sample = sample.select("text", "toxic")
    marked = sample.mapInArrow(run, "text string, toxic int, m0 bigint, m1 bigint, m2 bigint")
    for mark in ("m0", "m1", "m2"):
        marked = marked.dropDuplicates([mark, "toxic"])
    return marked.select("text", "toxic")


def _count_terms(sample: DataFrame) -> DataFrame:
    """Toxic and clean documents that hold each term; rare terms stay behind."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
                counts[toxic].update(_document_terms(set(fold(text.as_py()).split())))
            terms = list(counts[0] | counts[1])
            yield pa.RecordBatch.from_pydict(
                {"term": terms, "clean": [counts[0][t] for t in terms], "toxic": [counts[1][t] for t in terms]},
                schema=pa.schema([("term", pa.string()), ("clean", pa.int64()), ("toxic", pa.int64())]),
            )

    counted = sample.select("text", "toxic").mapInArrow(run, "term string, clean bigint, toxic bigint")
    return counted.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def _choose_terms(rows, n_clean: int, n_toxic: int) -> dict[str, float]:
    """Weights (log odds) of terms; one of a word and its stems is kept.

    Shorter stems come first, but a stem gives way to a single word that makes
    up most of its documents.
    """
    counts = {r["term"]: (r["clean"], r["toxic"]) for r in rows}
    weights: dict[str, float] = {}
    words_of: dict[str, int] = {}
    for term, (_, toxic) in counts.items():
        if term.endswith(" "):
            for n in STEM_LENGTHS:
                if len(term) - 2 > n:
                    words_of[term[: n + 1]] = max(words_of.get(term[: n + 1], 0), toxic)
    for term in sorted(counts, key=lambda t: (len(t.rstrip()), t)):
        clean, toxic = counts[term]
        stem = not term.endswith(" ")
        if stem and words_of.get(term, 0) > 0.7 * toxic:
            continue
        if any(term[: n + 1] in weights for n in STEM_LENGTHS if n + 1 < len(term.rstrip()) + (not stem)):
            continue
        weights[term] = math.log((toxic + 0.5) / (n_toxic + 1)) - math.log((clean + 0.5) / (n_clean + 1))
    return weights


def _densities(sample: DataFrame, lexicon: Lexicon) -> DataFrame:
    """For each sampled document: label, weight per word, and the two-word
    phrases around its matches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            rows = []
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
                folded = fold(text.as_py())
                phrases = set()
                for end, _ in automaton.iter(folded) if automaton else ():
                    start = folded.rfind(" ", 0, end)
                    stop = folded.find(" ", end)
                    before = folded.rfind(" ", 0, start)
                    after = folded.find(" ", stop + 1)
                    phrases |= {folded[a : b + 1] for a, b in ((before, stop), (start, after)) if a >= 0 and b > 0}
                rows.append({"toxic": toxic, "density": density(folded, automaton), "phrases": sorted(phrases)})
            yield pa.RecordBatch.from_pylist(
                rows,
                schema=pa.schema(
                    [("toxic", pa.int32()), ("density", pa.float64()), ("phrases", pa.list_(pa.string()))]
                ),
            )

    return sample.select("text", "toxic").mapInArrow(run, "toxic int, density double, phrases array<string>")


def _find_cut(values: list[tuple[float, int]]) -> float:
    """The density that divides the classes with the fewest errors, placed
    low in the gap between them."""
    values = sorted(values)
    clean_above = sum(not toxic for _, toxic in values)
    errors = best = clean_above
    low, high = 0.0, values[0][0] if values else 1.0
    for (value, toxic), (following, _) in zip(values, values[1:]):
        errors += 1 if toxic else -1
        if following > value and errors < best:
            best, low, high = errors, value, following
    return max(low + (high - low) / 3, 1e-6)


def fit(spark: SparkSession, docs: DataFrame, labels: DataFrame, seed: int = 7) -> Lexicon:
    """Learns a lexicon from ``docs`` (doc_id, text) whose ``labels`` (doc_id, toxic) are 0 or 1.

    At most ``SAMPLE_PER_CLASS`` documents of each class are used, drawn by a
    hash of their ids; copies and near copies count once.  Without toxic or without
    clean examples the lexicon is empty and every score 0.
    """
    labels = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    chosen = [labels.where(F.col("toxic") == c).orderBy(order, "doc_id").limit(SAMPLE_PER_CLASS) for c in (0, 1)]
    folder = f"{job_dir(spark, 'toxicity')}/sample"
    # The chosen ids are at most two times SAMPLE_PER_CLASS rows.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionAll(chosen[1])), "doc_id")
    _without_copies(sample).write.parquet(folder)
    sample = spark.read.parquet(folder)
    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_clean, n_toxic = totals.get(0, 0), totals.get(1, 0)
    if not n_clean or not n_toxic:
        return Lexicon({}, {}, 1.0)
    folder = f"{job_dir(spark, 'toxicity')}/terms"
    _count_terms(sample).where("toxic >= 2").write.parquet(folder)
    terms = spark.read.parquet(folder)
    # A term stays if it is in one of 200 toxic documents and chance would give fewer than one of all terms such a
    # share of toxic documents (Chernoff's bound for a binomial share).  So there are at most 200 times as many terms
    # as an average toxic document has.
    n, usual = F.col("toxic") + F.col("clean"), n_toxic / (n_toxic + n_clean)
    share = F.col("toxic") / n
    evidence = F.col("toxic") * F.log(share / usual) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - usual))
    ).otherwise(0.0)
    terms = (
        terms.where((F.col("toxic") * 200 >= n_toxic) & (evidence > math.log(terms.count() + 1)) & (share > 4 * usual / (1 + 3 * usual)))
        .collect()
    )
    lexicon = Lexicon(_choose_terms(terms, n_clean, n_toxic), {}, 1.0)
    phrases = (
        _densities(sample, lexicon)
        .select("toxic", F.explode("phrases").alias("phrase"))
        .groupBy("phrase")
        .agg(F.count_if(F.col("toxic") == 0).alias("clean"), F.count_if(F.col("toxic") == 1).alias("toxic"))
        .where((F.col("clean") >= 3) & (F.col("clean") / n_clean > 8 * F.col("toxic") / n_toxic))
        .collect()
    )
    taken_back = lambda phrase: sum(value for _, value in lexicon.automaton().iter(phrase)) if lexicon.weights else 0.0
    exceptions = {r["phrase"]: taken_back(r["phrase"]) for r in phrases}
    lexicon = Lexicon(lexicon.weights, {p: w for p, w in exceptions.items() if w > 0}, 1.0)
    scored = _densities(sample, lexicon).select("density", "toxic").collect()
    return Lexicon(lexicon.weights, lexicon.exceptions, _find_cut([(r["density"], r["toxic"]) for r in scored]))


def score(docs: DataFrame, lexicon: Lexicon, text: str = "text", out: str = "toxicity") -> DataFrame:
    """Adds the toxicity of every text, from 0 to 1; null and empty texts get 0.

    All rows and other columns are kept; a column already called ``out`` is replaced.
    """
    docs = docs.drop(out)
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            scores = [lexicon.score(density(fold(v.as_py()), automaton)) for v in batch.column(at)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, out]
            )

    return docs.mapInArrow(run, docs.withColumn(out, F.lit(0.0).cast("double")).schema)
