"""Mining of collocations: phrases whose words occur together more often than apart.

Counts come from stripes.  A stripe belongs to a prefix and counts what comes
next, and how often the prefix occurs at all.  Every task sums up the stripes
of its texts; Spark brings the stripes of a prefix together, and they are added
element by element.  A merged stripe holds all that a phrase needs: the counts
of its extensions, the total of its prefix, and the largest extension, which
may make the shorter phrase redundant.

First, words are prefixes.  Then pairs of words are, but only where both pairs
of a triple are frequent themselves, because a phrase is never more frequent
than its parts.

Words and pairs travel as 64-bit hashes that differ by language.  Stripes of
very common prefixes are cut up by what comes next, so no task gets all of one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablekit.llm.words import mix, word_hashes
from tablekit.sources.storage import job_dir

# Characters that no phrase crosses.
_BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
# Bytes of words; breaks, spaces and tabs are 0.  NUL belongs to words, so it
# gets a value that UTF-8 never uses.
_LETTERS = np.array([c | 32 if 65 <= c <= 90 else c or 255 for c in range(256)], np.uint8)
_LETTERS[_BREAKS | np.isin(np.arange(256), list(b" \t"))] = 0

# Words summed up before their stripes leave a task.
_WORDS_AT_ONCE = 1_000_000
# The frequent pairs are known to every task as bits of this many places.
_FILTER_BITS = 27
# About so many texts tell which prefixes are common.  This only decides how stripes are
# dealt out, never what is counted.
_SAMPLE_TEXTS = 2_000
# A prefix is common if it makes up this share of all; its stripe is cut in so many parts.
_COMMON, _PARTS = 0.001, 255


def pair_id(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + second)


def _pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts cut at breaks, and the text that each piece comes from."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    buffer = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    cuts = np.flatnonzero(_BREAKS[buffer[offsets[0] : offsets[-1]]]).astype(np.int32) + offsets[0]
    starts = np.sort(np.concatenate([offsets, cuts]))
    pieces = pa.Array.from_buffers(pa.string(), len(starts) - 1, [None, pa.py_buffer(starts), texts.buffers()[2] or pa.py_buffer(b"")])
    return pieces, np.searchsorted(offsets, starts[:-1], "right") - 1


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yields ids of words, which of them the next word follows directly, the
    languages' ids, and a function that returns the i-th words as text with their language."""
    for batch in batches:
        texts = batch.column("text").cast(pa.string())
        if not len(texts):
            continue
        pieces, text_of = _pieces(texts)
        language = batch.column("language").to_numpy().view(np.uint64)
        starts = np.frombuffer(pieces.buffers()[1], np.int32)
        data = np.frombuffer(pieces.buffers()[2], np.uint8)
        for first, counts, hashes in word_hashes(pieces, _LETTERS):
            piece = np.repeat(np.arange(first, first + len(counts)), counts)
            languages = language[text_of[piece]]
            follows = np.append(piece[1:] == piece[:-1], False)[: len(piece)]
            bounds = starts[first : first + len(counts) + 1]

            def spell(at: np.ndarray, piece=piece, bounds=bounds) -> tuple[list[str], pa.Array]:
                block = data[bounds[0] : bounds[-1]]
                solid = _LETTERS[block] != 0
                begins, ends = solid.copy(), solid.copy()
                begins[1:] &= ~solid[:-1]
                ends[:-1] &= ~solid[1:]
                inner = bounds[1:-1] - bounds[0]
                inner = inner[(inner > 0) & (inner < len(block))]
                begins[inner], ends[inner - 1] = solid[inner], solid[inner - 1]
                spans = zip(np.flatnonzero(begins)[at], np.flatnonzero(ends)[at] + 1)
                spelt = [block[low:high].tobytes().lower().decode() for low, high in spans]
                return spelt, batch.column("lang").take(pa.array(text_of[piece[at]]))

            yield mix(hashes + languages), follows, languages, spell


def _summed(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct key comes first, and how often it comes in all."""
    _, first, total = np.unique(keys, return_index=True, return_counts=True)
    return first, total


_STRIPES = "prefix bigint, part int, next binary, counts binary"


def _stripe_rows(prefix: np.ndarray, following: np.ndarray, counts: np.ndarray, common: np.ndarray) -> list[pa.Array]:
    """One row for each prefix, or for each part of a common one."""
    part = np.where(np.isin(prefix, common), following % np.uint64(_PARTS) + np.uint64(1), np.uint64(0)).astype(np.int32)
    order = np.lexsort((part, prefix))
    prefix, part = prefix[order], part[order]
    starts = np.flatnonzero(np.append(True, (prefix[1:] != prefix[:-1]) | (part[1:] != part[:-1])))[: len(prefix)]
    bounds = np.append(starts, len(prefix)).astype(np.int32)
    packed = lambda values: pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(bounds * np.int32(values.itemsize)), pa.py_buffer(values)]
    )
    return [
        pa.array(prefix[starts].view(np.int64)), pa.array(part[starts]),
        packed(following[order]), packed(counts[order].astype(np.int32)),
    ]


def _word_stripes(texts: DataFrame, common: np.ndarray) -> DataFrame:
    """Stripes of single words.  What comes next is a word, or 0 for the total;
    the language itself is the empty prefix, whose total is the number of words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            words, follows, languages = (np.concatenate(v) for v in zip(*held))
            first, second = words[:-1][follows[:-1]], words[1:][follows[:-1]]
            pairs, n_pairs = _summed(pair_id(first, second))
            singles = np.concatenate([words, languages])
            alone, n_alone = _summed(singles)
            return pa.RecordBatch.from_arrays(
                _stripe_rows(
                    np.concatenate([first[pairs], singles[alone]]),
                    np.concatenate([second[pairs], np.zeros(len(alone), np.uint64)]),
                    np.concatenate([n_pairs, n_alone]),
                    common,
                ),
                ["prefix", "part", "next", "counts"],
            )

        for words, follows, languages, _ in _words(batches):
            held.append((words, follows, languages))
            size += len(words)
            if size >= _WORDS_AT_ONCE:
                yield flush()
                held, size = [], 0
        if size:
            yield flush()

    return texts.mapInArrow(run, _STRIPES)


def _pair_stripes(texts: DataFrame, frequent: Broadcast, common: np.ndarray) -> DataFrame:
    """Stripes of pairs of words, where what comes next is the pair that
    overlaps in one word; and, in rows of their own, how the words of frequent
    pairs are written."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = frequent.value
        known = np.zeros(0, np.uint64)
        held, size = [], 0
        names = ["prefix", "part", "next", "counts", "word", "lang"]

        def flush() -> pa.RecordBatch:
            first, second = (np.concatenate(v) for v in zip(*held))
            triples, counts = _summed(pair_id(first, second))
            rows = _stripe_rows(first[triples], second[triples], counts, common)
            return pa.RecordBatch.from_arrays([*rows, *[pa.nulls(len(rows[0]), pa.string())] * 2], names)

        for words, follows, _, spell in _words(batches):
            pairs = pair_id(words[:-1], words[1:])
            place = pairs & np.uint64((1 << _FILTER_BITS) - 1)
            often = follows[:-1] & ((bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1)
            both = often[:-1] & often[1:]
            held.append((pairs[:-1][both], pairs[1:][both]))
            size += len(held[-1][0])
            if size >= _WORDS_AT_ONCE:
                yield flush()
                held, size = [], 0
            used = np.flatnonzero(np.append(often, False)[: len(words)] | np.append(False, often)[: len(words)])
            ids, at = np.unique(words[used], return_index=True)
            new = ~np.isin(ids, known)
            known = np.concatenate([known, ids[new]])
            spelt, languages = spell(used[at[new]])
            nothing = pa.nulls(len(spelt), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[new].view(np.int64)), pa.nulls(len(spelt), pa.int32()), nothing, nothing, pa.array(spelt, pa.string()), languages],
                names,
            )
        if size:
            yield flush()

    return texts.mapInArrow(run, f"{_STRIPES}, word string, lang string")


_COUNTED = "phrase bigint, prefix bigint, next bigint, count bigint"


def _merged(stripes: DataFrame, min_count: int) -> DataFrame:
    """Adds up the stripes of each prefix and returns their entries of ``min_count`` or more."""

    def add(prefix: np.ndarray, following: np.ndarray, counts: np.ndarray) -> tuple:
        order = np.lexsort((following, prefix))
        prefix, following = prefix[order], following[order]
        starts = np.flatnonzero(np.append(True, (prefix[1:] != prefix[:-1]) | (following[1:] != following[:-1])))
        return prefix[starts], following[starts], np.add.reduceat(counts[order], starts)

    def rows(prefix: np.ndarray, following: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        enough = counts >= min_count
        prefix, following, counts = prefix[enough], following[enough], counts[enough]
        phrase = np.where(following == 0, prefix, pair_id(prefix, following))
        signed = lambda x: pa.array(x.view(np.int64))
        return pa.RecordBatch.from_arrays(
            [signed(phrase), signed(prefix), signed(following), pa.array(counts)], ["phrase", "prefix", "next", "count"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not len(batch):
                continue
            following, counts = (pa.chunked_array([batch.column(c)]).combine_chunks() for c in ("next", "counts"))
            joined = lambda column, kind: np.frombuffer(b"".join(column.to_pylist()), kind)
            following, counts = joined(following, np.uint64), joined(counts, np.int32).astype(np.int64)
            lengths = np.array(batch.column("next").to_pandas().str.len()) // 8
            prefix = np.repeat(batch.column("prefix").to_numpy().view(np.uint64), lengths)
            if held is not None:
                prefix, following, counts = (np.concatenate(v) for v in zip(held, (prefix, following, counts)))
            last = prefix[-1]
            prefix, following, counts = add(prefix, following, counts)
            done = prefix != last
            yield rows(prefix[done], following[done], counts[done])
            held = prefix[~done], following[~done], counts[~done]
        if held is not None:
            yield rows(*held)

    dealt = stripes.repartition("prefix", "part").sortWithinPartitions("prefix", "part")
    return dealt.select("prefix", "next", "counts").mapInArrow(run, _COUNTED)


def _common_prefixes(stripes: DataFrame) -> np.ndarray:
    """Prefixes that make up a large share of what the stripes count; at most 1 / share of each length."""
    counted = stripes.select("prefix", F.expr("octet_length(next)").alias("size")).groupBy("prefix").agg(F.sum("size").alias("size"))
    total = counted.agg(F.sum("size")).first()[0] or 0
    found = counted.where(F.col("size") >= _COMMON * total).select("prefix").toPandas()["prefix"]
    return found.to_numpy(np.int64).view(np.uint64)


def _frequent_bits(pairs: DataFrame) -> np.ndarray:
    """A bit for each place that the id of a pair falls on; never more than 2**27 bits."""
    place = F.col("phrase").bitwiseAND(F.lit((1 << _FILTER_BITS) - 1))
    found = (
        pairs.select(F.shiftright(place, 6).alias("at"), F.expr("shiftleft(1L, cast(phrase & 63 as int))").alias("bit"))
        .groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    )
    bits = np.zeros(1 << (_FILTER_BITS - 6), np.uint64)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bits


def _score(a: str, l: str, r: str) -> str:
    """Millionths of a*a/(l*r), rounded down; the products need more than 64 bits."""
    wide = lambda c: f"cast({c} as decimal(15,0))"
    return f"cast((cast(1000000 as decimal(7,0)) * ({wide(a)} * {wide(a)})) div ({wide(l)} * {wide(r)}) as bigint)"


def collocations(
    spark: SparkSession, docs: DataFrame, min_count: int = 10, redundant_from: int = 50, top: int = 2_000
) -> DataFrame:
    """The best phrases of two and three words for each language of ``docs`` (text, lang).

    Returns ``lang``, ``rank``, ``phrase``, ``a`` (its count), ``l`` and ``r``
    (counts of its two parts at the weakest cut), ``n`` (words of the language)
    and ``score`` (millionths of a*a/(l*r), the lowest of all cuts).  A phrase
    occurs ``min_count`` times at least; one that stands in a longer phrase in
    ``redundant_from`` percent of its places or more is left out.

    A-Z count as a-z; words are separated by spaces and tabs, and phrases do not
    cross punctuation or line ends.  A null ``lang`` is ``und``; null and empty
    texts hold no words; repeated rows count again.
    """
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("language"))
    folder = job_dir(spark, "phrases")
    stored = lambda name, schema: spark.read.schema(schema).parquet(f"{folder}/{name}")

    nothing = np.zeros(0, np.uint64)
    texts.sample(min(1.0, _SAMPLE_TEXTS / max(1, texts.count())), seed=1).write.parquet(f"{folder}/sample")
    sample = stored("sample", texts.schema)
    common = _common_prefixes(_word_stripes(sample, nothing))
    _merged(_word_stripes(texts, common), min_count).write.parquet(f"{folder}/words")
    counted = stored("words", _COUNTED)
    words = counted.where("next = 0").select("phrase", "count")
    pairs = counted.where("next != 0").select("phrase", F.col("prefix").alias("w1"), F.col("next").alias("w2"), F.col("count").alias("a"))

    frequent = spark.sparkContext.broadcast(_frequent_bits(pairs))
    common = _common_prefixes(_pair_stripes(sample, frequent, nothing).where("next is not null"))
    _pair_stripes(texts, frequent, common).write.parquet(f"{folder}/stripes")
    stripes = stored("stripes", f"{_STRIPES}, word string, lang string")
    _merged(stripes.where("next is not null"), min_count).write.parquet(f"{folder}/pairs")
    triples = stored("pairs", _COUNTED).select("prefix", "next", F.col("count").alias("a"))
    spelling = stripes.where("word is not null").groupBy(F.col("prefix").alias("id")).agg(F.min("word").alias("word"), F.min("lang").alias("lang"))

    count_of = lambda word, name: words.select(F.col("phrase").alias(word), F.col("count").alias(name))
    longest = triples.select(F.explode(F.array("prefix", "next")).alias("phrase"), "a").groupBy("phrase").agg(F.max("a").alias("longest"))
    twos = (
        pairs.join(longest, "phrase", "left")
        .where(f"longest is null or 100 * longest < {redundant_from} * a")
        .join(count_of("w1", "l"), "w1").join(count_of("w2", "r"), "w2")
        .select("w1", "w2", F.lit(None).cast("bigint").alias("w3"), "a", "l", "r", F.expr(_score("a", "l", "r")).alias("score"))
    )
    before = pairs.select(F.col("phrase").alias("prefix"), "w1", F.col("a").alias("l2"))
    after = pairs.select(F.col("phrase").alias("next"), "w1", "w2", "a").toDF("next", "w2", "w3", "r1")
    cuts = (
        triples.join(before, "prefix").join(after, "next").join(count_of("w1", "l1"), "w1").join(count_of("w3", "r2"), "w3")
        .withColumn("s1", F.expr(_score("a", "l1", "r1"))).withColumn("s2", F.expr(_score("a", "l2", "r2")))
    )
    threes = cuts.select(
        "w1", "w2", "w3", "a", F.expr("if(s1 <= s2, l1, l2)").alias("l"), F.expr("if(s1 <= s2, r1, r2)").alias("r"),
        F.least("s1", "s2").alias("score"),
    )
    spelt = lambda i: spelling.select(F.col("id").alias(f"w{i}"), F.col("word").alias(f"word{i}"))
    leading = lambda *by: F.rank().over(Window.partitionBy("lang", *by).orderBy(F.desc("score"), F.desc("a")))
    # Only the best of each part of a language can be among its best.
    part = F.pmod(F.xxhash64("w1", "w2", "w3"), F.lit(int(spark.conf.get("spark.sql.shuffle.partitions"))))
    best = (
        twos.unionByName(threes).join(spelling.select(F.col("id").alias("w1"), F.col("word").alias("word1"), "lang"), "w1")
        .withColumn("part", part).withColumn("place", leading("part")).where(F.col("place") <= top)
        .withColumn("place", leading()).where(F.col("place") <= top)
        .join(spelt(2), "w2").join(spelt(3), "w3", "left")
        .withColumn("phrase", F.concat_ws(" ", "word1", "word2", "word3"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    total = words.select(F.col("phrase").alias("language"), F.col("count").alias("n"))
    return (
        best.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
        .withColumn("language", F.xxhash64("lang")).join(total, "language")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
