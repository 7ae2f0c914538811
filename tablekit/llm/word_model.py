"""Scores of texts under a hierarchical Pitman-Yor word model.

Each context is a restaurant, each word that follows it a customer, each table
serves one word.  The restaurants of single preceding words share one parent,
which holds all words and falls back on a uniform choice.  A table in a
context counts as one customer in the parent, so words that follow many
contexts become likely everywhere.  Gibbs sweeps seat the customers of each
word anew, given all other tables, and the predictive probabilities of the
later sweeps are averaged.

Every word opens a context and every pair of words counts, so what the model
knows grows with the corpus.  Up to ``NUMBERED_WORDS`` of the most frequent words have
numbers in place of hashes.  Tasks and driver hold the figures of such words,
one value a word.  Pairs of two numbered words are most of all pairs; they are
dealt into parts, and a part is one row that holds its pairs sorted and packed.
Pairs with another word are rows of their own, joined with the figures of their
words.  This has no influence on results.

The probability of a word after a context is ``direct + backoff * unigram``.  Its
logarithm is ``log(unigram) + log(backoff)``, which depends on single words, plus
``log(1 + direct / (backoff * unigram))``, which depends on the pair and is 0
for a pair never seen.  So a text's score is a sum of one value for each word and
each pair in it.  Tasks that read texts know the values of numbered words and of
the most frequent pairs; they send the keys of all others, packed, to where the
pairs are.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.words import mix, word_hashes
from tablekit.sources.storage import Files, drop_old_shuffles, job_dir

NUMBERED_WORDS = 500_000
# Tasks that read texts hold the values of pairs from this share of all tokens on: one million at most.
FREQUENT_SHARE = 1e-6
# Pairs are dealt into this many parts at least, and into one for so many training tokens.
_PARTS, _PART_TOKENS = 32, 2_000_000
# So many tokens, keys of texts, or rows of values are packed together.
_PACKED = 1_000_000
# Sums of numbered words are added up in so many slices.
_SLICES = 16
# The token after the last word of a text, which also precedes its first word.
END = 0
SWEEPS, KEPT_SWEEPS = 8, 5
_STRENGTH = 1.0
_PAIRS = "context bigint, word bigint, n bigint"


def token_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """As ``word_hashes``, with the end token after each text; hashes are signed."""
    for first, counts, words in word_hashes(pc.fill_null(texts, "")):
        words = np.where(words == END, np.uint64(1), words)
        yield first, counts + 1, np.insert(words, np.cumsum(counts), END).view(np.int64)


def _summed(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(np.concatenate(keys), return_counts=True) if keys else (np.zeros(0, np.int64),) * 2


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (hash) and ``n`` over all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = _summed([tokens for _, _, tokens in token_hashes(batch.column("text"))])
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], ["word", "n"])

    return docs.select("text").mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def places(sorted_values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Index of each wanted value in the sorted ones; -1 if absent."""
    if not len(sorted_values):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(sorted_values, wanted), len(sorted_values) - 1)
    return np.where(sorted_values[at] == wanted, at, -1)


def successions(texts: pa.Array, common: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """First text, tokens of each text, and for every token its context and itself.

    Common words are given by their place among ``common``, from 1 on; others by their hash.
    """
    for first, counts, tokens in token_hashes(texts):
        at = places(common, tokens)
        words = np.where(at >= 0, at + 1, tokens)
        end = places(common, np.array([END]))[0] + 1
        yield first, counts, np.append(end, words[:-1]), words


def pack(values: np.ndarray) -> bytes:
    """Values of 8 bytes, compressed with their first bytes side by side, then their second ones, and so on."""
    columns = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(columns, codec="zstd", asbytes=True)


def unpack(packed: bytes, kind: type = np.int64) -> np.ndarray:
    size = int.from_bytes(packed[:8], "little")
    columns = np.frombuffer(pa.decompress(packed[8:], 8 * size, codec="zstd"), np.uint8)
    return np.ascontiguousarray(columns.reshape(8, size).T).view(kind).ravel()


def _pack_sorted(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed, np.uint64), dtype=np.uint64)


def _dealt(parts: int, keys: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, np.ndarray, ...]]:
    """For each part its sorted keys, without what the part tells, and their columns."""
    order = np.argsort(keys)
    keys = keys[order]
    part = (keys % np.uint64(parts)).astype(np.min_scalar_type(parts))
    dealt = np.argsort(part, kind="stable")
    columns = [(keys // np.uint64(parts))[dealt], *(c[order[dealt]] for c in columns)]
    for at, (low, high) in enumerate(pairwise([0, *np.cumsum(np.bincount(part, minlength=parts))])):
        if low < high:
            yield at, *(c[low:high] for c in columns)


def _pair_keys(context: np.ndarray, word: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of pairs, and whether both words have numbers, which are below ``size``.

    The key of two numbered words tells their numbers; other keys are hashes from 2**63 on.
    """
    near = (context > 0) & (context < size) & (word > 0) & (word < size)
    hashed = mix(context.view(np.uint64) ^ np.uint64(0xA0761D6478BD642F)) + word.view(np.uint64)
    return np.where(near, (context * size + word).view(np.uint64), hashed | np.uint64(1 << 63)), near


def _word_keys(words: np.ndarray) -> np.ndarray:
    return words.view(np.uint64) | np.uint64(1 << 63)


# A part's pairs of numbered words: keys of those seen ``once``, and of those seen ``n`` times; and all its ``far`` pairs.
_PART = pa.schema([("part", pa.int32()), *((c, pa.binary()) for c in ("once", "again", "n", "far_context", "far_word", "far_n"))])
_PART_SQL = "part int, once binary, again binary, n binary, far_context binary, far_word binary, far_n binary"


def count_pairs(docs: DataFrame, common: np.ndarray, parts: int) -> DataFrame:
    """All pairs of words in all texts, one row for each part."""
    size = len(common) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def send() -> pa.RecordBatch:
            context, word = (np.concatenate(x) for x in zip(*waiting))
            waiting.clear()
            keys, near = _pair_keys(context, word, size)
            found, n = np.unique(keys[near], return_counts=True)
            rows = [{"part": p, "again": _pack_sorted(k), "n": pack(m)} for p, k, m in _dealt(parts, found, n)]
            found, at, n = np.unique(keys[~near], return_index=True, return_counts=True)
            for part, _, c, w, m in _dealt(parts, found, context[~near][at], word[~near][at], n):
                rows.append({"part": part, "far_context": pack(c), "far_word": pack(w), "far_n": pack(m)})
            return pa.RecordBatch.from_pylist(rows, _PART)

        for batch in batches:
            for _, _, context, word in successions(batch.column("text"), common):
                waiting.append((context, word))
                if sum(len(w) for _, w in waiting) >= _PACKED:
                    yield send()
        if waiting:
            yield send()

    def add(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each distinct key is first, in the order of keys, and its sum."""
        order = np.argsort(keys, kind="stable")
        starts = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
        return order[starts], np.add.reduceat(n[order], starts) if len(starts) else n

    def total(rows: pa.Table) -> pa.Table:
        def column(name: str, unpacked: Callable[[bytes], np.ndarray] = unpack, kind: type = np.int64) -> np.ndarray:
            return np.concatenate([np.zeros(0, kind), *(unpacked(v) for v in rows.column(name).drop_null().to_pylist())])

        keys = column("again", _unpack_sorted, np.uint64)
        at, n = add(keys, column("n"))
        keys = keys[at]
        context, word = column("far_context"), column("far_word")
        at, far_n = add(_pair_keys(context, word, size)[0], column("far_n"))
        row = {"part": rows.column("part")[0].as_py(), "once": _pack_sorted(keys[n == 1]), "again": _pack_sorted(keys[n > 1])}
        row |= {"n": pack(n[n > 1]), "far_context": pack(context[at]), "far_word": pack(word[at]), "far_n": pack(far_n)}
        return pa.Table.from_pylist([row], _PART)

    return docs.select("text").mapInArrow(run, _PART_SQL).groupBy("part").applyInArrow(total, _PART_SQL)


def _far_pairs(parts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in zip(*(c.to_pylist() for c in batch.columns)):
                yield pa.RecordBatch.from_arrays([pa.array(unpack(c)) for c in columns], ["context", "word", "n"])

    return parts.select("far_context", "far_word", "far_n").mapInArrow(run, _PAIRS)


def seat(customers: np.ndarray, new_table: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables after seating ``customers`` who all eat one dish.

    ``new_table``: weight of opening a table.  The first customers come one by
    one, later ones in groups of a sixteenth of those seated.
    """
    tables = np.minimum(customers, 1)
    left, seated = np.flatnonzero(customers > 1), 1
    while len(left):
        step = max(1, seated // 16)
        chance = np.clip(new_table[left] / np.maximum(new_table[left] + seated - discount * tables[left], 1e-12), 0, 1)
        group = np.minimum(step, customers[left] - seated)
        tables[left] += rng.random(len(left)) < chance if step == 1 else rng.binomial(group, chance)
        seated += step
        left = left[customers[left] > seated]
    return tables


@dataclass(frozen=True)
class _Numbering:
    """How the keys of pairs of numbered words are to be read."""

    size: int
    parts: int

    def words(self, part: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of contexts and words."""
        return np.divmod(keys.view(np.int64) * self.parts + part, self.size)

    def sums(self, pairs: DataFrame, tables: Callable[[dict, np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Tables that each numbered word has in all contexts, and that each has as a context.

        ``tables`` gives those of a row's pairs, from the row, their contexts and words.
        """
        schema = pa.schema([("slice", pa.int32()), ("sums", pa.binary())])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((2, self.size))
            for batch in batches:
                for row in batch.to_pylist():
                    context, word = self.words(row["part"], _unpack_sorted(row["keys"]))
                    opened = tables(row, context, word)
                    sums += [np.bincount(word, opened, self.size), np.bincount(context, opened, self.size)]
            slices = np.array_split(sums.ravel().astype(np.int64), _SLICES)
            yield pa.RecordBatch.from_pylist([{"slice": i, "sums": pack(s)} for i, s in enumerate(slices)], schema)

        def add(rows: pa.Table) -> pa.Table:
            total = sum(unpack(s) for s in rows.column("sums").to_pylist())
            return pa.Table.from_pylist([{"slice": rows.column("slice")[0].as_py(), "sums": pack(total)}], schema)

        sql = "slice int, sums binary"
        rows = pairs.mapInArrow(run, sql).groupBy("slice").applyInArrow(add, sql).toArrow().sort_by("slice")
        total = np.concatenate([np.zeros(0, np.int64), *(unpack(s) for s in rows.column("sums").to_pylist())])
        return tuple((total if len(total) else np.zeros(2 * self.size)).reshape(2, self.size).astype(float))


@dataclass(frozen=True)
class WordModel:
    """``near``: two rows for each part, with the ``keys`` of pairs of numbered words, their ``n`` and their ``tables``
    in all of ``KEPT_SWEEPS`` seatings; both are null in the row of pairs seen once.  ``far``: ``context``, ``word``, ``n`` and average
    ``tables`` of all other pairs.  ``common``: sorted hashes of the numbered words.
    ``unseen``: probability of any new word."""

    near: DataFrame
    far: DataFrame
    common: np.ndarray
    parts: int
    discount: float
    unseen: float
    tokens: int
    distinct: int

    @property
    def numbering(self) -> _Numbering:
        return _Numbering(len(self.common) + 1, self.parts)

    @property
    def pairs(self) -> DataFrame:
        """``context``, ``word``, ``n`` and ``tables`` (average number) of all pairs."""
        numbering = self.numbering

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    keys, n, tables = _near_pairs(row["keys"], row["n"], row["tables"])
                    columns = [*numbering.words(row["part"], keys), n, tables]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["context", "word", "n", "tables"])

        return self.near.mapInArrow(run, f"{_PAIRS}, tables double").unionByName(self.far)


def _near_pairs(keys: bytes, n: bytes | None, tables: bytes | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, occurrences and average tables from a row of ``WordModel.near``."""
    found = _unpack_sorted(keys)
    if n is None:
        return found, np.ones(len(found), np.int64), np.ones(len(found))
    return found, unpack(n), unpack(tables) / KEPT_SWEEPS


def _most_frequent(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes and counts of the words from that count on which leaves at most ``NUMBERED_WORDS``, and 2 at least."""
    levels = counts.where("n > 1").groupBy("n").agg(F.count("*").alias("words")).toArrow().sort_by([("n", "descending")])
    fits = np.cumsum(levels.column("words").to_numpy()) <= NUMBERED_WORDS
    if not fits.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    least = int(levels.column("n").to_numpy()[fits][-1])
    found = counts.where(F.col("n") >= least).select("word", "n").toArrow().sort_by("word")
    return found.column("word").to_numpy(), found.column("n").to_numpy()


def _numbered(word: str, common: np.ndarray) -> Column:
    return F.col(word).between(1, len(common))


def _joined(common: np.ndarray, rows: DataFrame, key: str, rare: DataFrame) -> DataFrame:
    """Adds what ``rare`` has for words without a number; the columns of all other rows are null."""
    numbered = _numbered(key, common)
    return rows.where(~numbered).join(rare, key, "left").unionByName(rows.where(numbered), allowMissingColumns=True)


def _by_number(table: DataFrame, common: np.ndarray, *columns: str) -> list[np.ndarray]:
    """Columns of the numbered words, each value at the place of its word's number."""
    rows = table.where(_numbered("word", common)).select("word", *columns).toArrow()
    number = rows.column("word").to_numpy()
    found = [np.zeros(len(common) + 1) for _ in columns]
    for values, column in zip(found, columns):
        values[number] = rows.column(column).to_numpy()
    return found


def _opening(batch: pa.RecordBatch, known: list[np.ndarray]) -> np.ndarray:
    """Weight of a new table for pairs; ``known`` has the figures of numbered words that the columns lack."""
    product = np.ones(len(batch))
    for key, column, figures in zip(("context", "word"), ("weight", "chance"), known):
        words, given = batch.column(key).to_numpy(), np.asarray(batch.column(column), dtype=float)
        product *= np.where(np.isnan(given), figures[np.where((words > 0) & (words < len(figures)), words, 0)], given)
    return product


def _seated(rows: DataFrame, discount: float, seed: int, draws: int = 1, known: list[np.ndarray] | None = None) -> DataFrame:
    """Adds ``tables`` to rows with ``n`` customers and the weight ``opening`` of a new table, or what makes it up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = None
        for batch in batches:
            if not len(batch):
                continue
            n = batch.column("n").to_numpy()
            opening = batch.column("opening").to_numpy() if known is None else _opening(batch, known)
            rng = rng or np.random.default_rng([seed, *np.abs([batch.column("word")[0].as_py(), len(batch)])])
            tables = sum(seat(n, opening, discount, rng) for _ in range(draws)) / draws
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tables, pa.float64())], [*batch.schema.names, "tables"])

    return rows.mapInArrow(run, rows.withColumn("tables", F.lit(0.0)).schema)


def _sides(pairs: DataFrame, **columns: tuple[Column, Column]) -> DataFrame:
    """Sums for each ``word``: each column has what a pair adds for its word, and what it adds for its context."""
    side = lambda key, at: F.struct(F.col(key).alias("word"), *(c[at].alias(name) for name, c in columns.items()))
    each = pairs.select(F.explode(F.array(side("word", 0), side("context", 1))).alias("t")).select("t.*")
    return each.groupBy("word").agg(*(F.sum(name).alias(name) for name in columns))


def fit(spark: SparkSession, docs: DataFrame, seed: int = 5) -> tuple[WordModel, DataFrame]:
    """The model of all texts of ``docs``, and its words: ``word``, ``n``, ``unigram``
    (probability in the parent) and ``backoff`` (the parent's weight after the word)."""
    folder = job_dir(spark, "word_model")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    counts = stored(count_words(docs), "counts")
    size = counts.agg(F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    tokens, distinct, once, twice = (v or 0 for v in size)
    discount = min(0.9, max(0.1, once / max(1, once + 2 * twice)))
    common, n = _most_frequent(counts)
    n = np.append(0, n)
    numbering = _Numbering(len(common) + 1, max(_PARTS, tokens // _PART_TOKENS))
    parts = stored(count_pairs(docs, common, numbering.parts), "pairs")
    single_pairs, again = parts.select("part", F.col("once").alias("keys")), parts.select("part", F.col("again").alias("keys"), "n")

    # A pair seen once has one table in any seating.
    one, none, single = F.lit(1), F.lit(0), (F.col("n") == 1).cast("long")
    far = _far_pairs(parts)
    drop_old_shuffles(spark)
    words = stored(_sides(far, n=(F.col("n"), none), sent_once=(single, none), opened_once=(none, single), followers=(none, one)), "words")
    ones = lambda row, context, word: np.ones(len(word))
    sent_once, opened_once = numbering.sums(single_pairs, ones)
    followers = opened_once + numbering.sums(again, ones)[1]
    for known, more in zip((sent_once, opened_once, followers), _by_number(words, common, "sent_once", "opened_once", "followers")):
        known += more
    # A word seen once has one table in the parent too, so only the others are seated there.
    rare = words.where((F.col("n") > 1) & ~_numbered("word", common))
    any_rare = not rare.isEmpty()
    if any_rare:
        rare, far_again = stored(rare, "rare"), stored(far.where("n > 1"), "far")
    base, root, unseen = 1 / (distinct + 1), float(distinct), 1 / (distinct + 1)
    once_chance = base
    weight, chance = _STRENGTH + discount * followers, n / max(1, tokens)
    state = rare.select(
        "word", (_STRENGTH + discount * F.col("followers")).alias("weight"), (F.col("n") / max(1, tokens)).alias("chance")
    )

    def seat_near(weight: np.ndarray, chance: np.ndarray, sweep: int, draws: int = 1) -> Callable[[dict, np.ndarray, np.ndarray], np.ndarray]:
        def tables(row: dict, context: np.ndarray, word: np.ndarray) -> np.ndarray:
            rng, customers = np.random.default_rng([seed + sweep, row["part"]]), unpack(row["n"])
            opening = weight[context] * chance[word]
            return sum(seat(customers, opening, discount, rng) for _ in range(draws))

        return tables

    def seat_far(state: DataFrame, weights: list[np.ndarray], sweep: int, draws: int = 1) -> DataFrame:
        rows = _joined(common, far_again, "context", state.select(F.col("word").alias("context"), "weight"))
        rows = _joined(common, rows, "word", state.select("word", "chance")).select("context", "word", "n", "weight", "chance")
        return _seated(rows, discount, seed + sweep, draws, weights).drop("weight", "chance")

    opened_by = {"sent": (F.col("tables"), F.lit(0.0)), "opened": (F.lit(0.0), F.col("tables"))}
    plus = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0.0))
    kept, new = [], []
    for sweep in range(SWEEPS if tokens else 0):
        # Each table counts for its context, and as a customer of the parent for its word.
        sent, opened = numbering.sums(again, seat_near(weight, chance, sweep))
        opening, rng = (_STRENGTH + discount * root) * base, np.random.default_rng([seed, sweep])
        customers, root = float(once), float(once)
        if any_rare:
            tables = stored(_sides(seat_far(state, [weight, chance], sweep), **opened_by), f"tables-{sweep}")
            for known, more in zip((sent, opened), _by_number(tables, common, "sent", "opened")):
                known += more
            parent = rare.join(tables, "word", "left").select(
                "word", plus("sent_once", "sent").cast("long").alias("n"), plus("opened_once", "opened").alias("opened"), F.lit(opening).alias("opening")
            )
            parent = stored(_seated(parent, discount, seed + sweep), f"sweep-{sweep}")
            more = parent.agg(F.sum("n"), F.sum("tables")).first()
            customers, root = customers + more[0], root + more[1]
        sent = (sent_once + sent).astype(np.int64)
        tables = seat(sent, np.full(len(sent), opening), discount, rng)
        customers, root = customers + sent.sum(), root + tables.sum()
        unseen = float((_STRENGTH + discount * root) * base / (_STRENGTH + customers))
        weight = _STRENGTH + discount * (opened_once + opened)
        chance = (sent - discount * tables) / (_STRENGTH + customers) + unseen
        if any_rare:
            state = parent.select(
                "word",
                (_STRENGTH + discount * F.col("opened")).alias("weight"),
                ((F.col("n") - discount * F.col("tables")) / float(_STRENGTH + customers) + unseen).alias("chance"),
            )
        drop_old_shuffles(spark)
        if sweep >= SWEEPS - KEPT_SWEEPS:
            kept.append((weight, chance, state))
            new.append((unseen, float((1 - discount) / (_STRENGTH + customers) + unseen)))
    if kept:
        weight, chance = (sum(k[i] for k in kept) / len(kept) for i in (0, 1))
        unseen, once_chance = (sum(v) / len(new) for v in zip(*new))
    if kept and any_rare:
        every = kept[0][2]
        for _, _, more in kept[1:]:
            every = every.unionAll(more)
        state = stored(every.groupBy("word").agg(F.avg("weight").alias("weight"), F.avg("chance").alias("chance")), "state")

    # The pairs' own tables are averaged over seatings in the averaged state.
    last = seat_near(weight, chance, SWEEPS, KEPT_SWEEPS)

    def add_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            tables = [pack(last(r, *numbering.words(r["part"], _unpack_sorted(r["keys"])))) for r in rows]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tables, pa.binary())], [*batch.schema.names, "tables"])

    near = stored(again.mapInArrow(add_tables, "part int, keys binary, n binary, tables binary"), "near")
    opened = opened_once + numbering.sums(near, lambda row, context, word: unpack(row["tables"]))[1] / KEPT_SWEEPS
    far = far.where("n = 1").withColumn("tables", F.lit(1.0))
    rest = words.where(~_numbered("word", common))
    if any_rare:
        seated = stored(seat_far(state, [weight, chance], SWEEPS, KEPT_SWEEPS), "seated")
        far = far.unionByName(seated)
        tables = stored(_sides(seated, **opened_by), "tables")
        opened += _by_number(tables, common, "opened")[0]
        rest = rest.join(state.select("word", "chance"), "word", "left").join(tables.select("word", "opened"), "word", "left")
    else:
        rest = rest.withColumns({"chance": F.lit(None).cast("double"), "opened": F.lit(None).cast("double")})
    rest = rest.select(
        "word",
        "n",
        F.coalesce("chance", F.lit(once_chance)).alias("unigram"),
        ((_STRENGTH + discount * plus("opened_once", "opened")) / (_STRENGTH + F.col("n"))).alias("backoff"),
    )
    backoff = (_STRENGTH + discount * opened) / (_STRENGTH + n)
    numbered = pa.table({"word": np.arange(1, len(n)), "n": n[1:], "unigram": chance[1:], "backoff": backoff[1:]})
    vocabulary = stored(spark.createDataFrame(numbered, rest.schema).unionAll(rest) if len(common) else rest, "vocabulary")
    sweeps = (f"{name}-{sweep}" for name in ("tables", "sweep") for sweep in range(SWEEPS))
    for name in ("counts", "words", "rare", "far", "state", "tables", *sweeps):
        Files(spark, folder).delete(f"{folder}/{name}")
    drop_old_shuffles(spark)
    near = single_pairs.unionByName(near, allowMissingColumns=True)
    return WordModel(near, far, common, numbering.parts, discount, unseen, tokens, distinct), vocabulary


@dataclass(frozen=True)
class _Values:
    """What a pair or word adds to both scores of a text in which it was taken for unknown."""

    discount: float
    unseen: float
    # Of numbered words, by number: occurrences, weight of the parent after the word, probability in the parent.
    figures: list[np.ndarray]
    # The same of words seen once, which are all alike.
    once: tuple[float, float, float]

    def _figure(self, which: int, words: np.ndarray, joined: np.ndarray) -> np.ndarray:
        known = self.figures[which]
        numbered = (words > 0) & (words < len(known))
        return np.where(numbered, known[np.where(numbered, words, 0)], np.where(np.isnan(joined), self.once[which], joined))

    def of_pairs(self, n: np.ndarray, tables: np.ndarray, seen: np.ndarray, backoff: np.ndarray, unigram: np.ndarray) -> np.ndarray:
        return np.log10(1 + (n - self.discount * tables) / (_STRENGTH + seen) / (backoff * unigram))

    def of_words(self, n: np.ndarray, backoff: np.ndarray, unigram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.log10(unigram * backoff / self.unseen), np.log10((n + 0.1) / 0.1)

    def of_near(self, context: np.ndarray, word: np.ndarray, n: np.ndarray, tables: np.ndarray) -> np.ndarray:
        seen, backoff, unigram = self.figures
        return self.of_pairs(n, tables, seen[context], backoff[context], unigram[word])

    def of_far(self, rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keys, what they add to the model's score, and to that of single words, for rows of ``_value_rows``."""
        context, word, n, tables = (np.asarray(rows.column(c)) for c in ("context", "word", "n", "tables"))
        seen, backoff, unigram = (np.asarray(rows.column(c), dtype=float) for c in ("seen", "backoff", "unigram"))
        seen, backoff = self._figure(0, context, seen), self._figure(1, context, backoff)
        unigram = self._figure(2, word, unigram)
        alone, base = self.of_words(n, backoff, unigram)
        single = tables == 0
        keys = np.where(single, _word_keys(word), _pair_keys(context, word, len(self.figures[0]))[0])
        gain = np.where(single, alone, self.of_pairs(n, tables, seen, backoff, unigram))
        # In single precision, which packs into half the bytes.
        return keys, gain.astype(np.float32).astype(float), np.where(single, base, 0.0)


def _value_rows(model: WordModel, words: DataFrame, rare: DataFrame) -> DataFrame:
    """Pairs with a word that has no number, and all such words as pairs with themselves without tables.

    Words seen repeatedly bring their figures, from ``rare``.
    """
    common, seen = model.common, F.col("n").cast("double").alias("seen")
    pairs = _joined(common, model.far, "context", rare.select(F.col("word").alias("context"), seen, "backoff"))
    pairs = _joined(common, pairs, "word", rare.select("word", "unigram"))
    alone = words.where(~_numbered("word", common))
    return pairs.unionByName(alone.select(F.col("word").alias("context"), "word", "n", F.lit(0.0).alias("tables"), seen, "backoff", "unigram"))


# Messages of one part: its ``_NEAR`` pairs; ``_FAR`` keys with what they add to both scores; keys ``_ASKED`` for by the
# texts from row ``first`` on; and ``_SUMS`` of what is known of texts already.
_NEAR, _FAR, _ASKED, _SUMS = range(4)
_MESSAGE = pa.schema([("part", pa.int32()), ("kind", pa.int32()), ("first", pa.int64()), *((c, pa.binary()) for c in ("keys", "n", "tables"))])
_MESSAGE_SQL = "part int, kind int, first bigint, keys binary, n binary, tables binary"
_TEXTS = pa.schema(
    [("row", pa.int64()), ("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64()), ("gain", pa.float64())]
)
_TEXTS_SQL = "row bigint, doc_id bigint, n_tokens bigint, n_known bigint, base double, gain double"


def _far_values(rows: DataFrame, values: _Values, parts: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, ...]] = []

        def send() -> pa.RecordBatch:
            columns = [np.concatenate(x) for x in zip(*waiting)]
            waiting.clear()
            dealt = _dealt(parts, *columns)
            messages = [{"part": p, "kind": _FAR, "keys": _pack_sorted(k), "n": pack(g), "tables": pack(b)} for p, k, g, b in dealt]
            return pa.RecordBatch.from_pylist(messages, _MESSAGE)

        for batch in batches:
            waiting.append(values.of_far(batch))
            if sum(len(w[0]) for w in waiting) >= _PACKED:
                yield send()
        if waiting:
            yield send()

    return rows.mapInArrow(run, _MESSAGE_SQL)


def _ask(docs: DataFrame, model: WordModel, values: _Values, frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Adds up the values of numbered words and frequent pairs in each text, and asks for all others."""
    common, parts = model.common, model.parts
    seen, backoff, unigram = (f[1:] for f in values.figures)
    alone, base = (np.append(0, v) for v in values.of_words(seen, backoff, unigram))
    known, gains = frequent

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def send() -> pa.RecordBatch:
            keys, rows = (np.concatenate(x) for x in zip(*waiting))
            waiting.clear()
            first, dealt = int(rows.min()), _dealt(parts, keys, rows)
            messages = [{"part": p, "kind": _ASKED, "first": first, "keys": _pack_sorted(k), "n": pack(r - first)} for p, k, r in dealt]
            return pa.RecordBatch.from_pylist(messages, _MESSAGE)

        for batch in batches:
            row = batch.column("row").to_numpy()
            for first, counts, context, word in successions(batch.column("text"), common):
                text = np.repeat(np.arange(len(counts)), counts)
                number = np.where((word > 0) & (word < len(base)), word, 0)
                keys, near = _pair_keys(context, word, len(base))
                at = places(known, keys)
                gain = alone[number] + (np.where(at >= 0, gains[at], 0.0) if len(known) else 0.0)
                sums = [np.bincount(text, weights, len(counts)) for weights in (number > 0, base[number], gain)]
                texts = slice(first, first + len(counts))
                columns = [row[texts], batch.column("doc_id").slice(first, len(counts)), counts, sums[0].astype(np.int64), *sums[1:]]
                summed = pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], schema=_TEXTS)
                done = {"part": int(row[first]) % parts, "kind": _SUMS, "keys": summed.serialize().to_pybytes()}
                yield pa.RecordBatch.from_pylist([done], _MESSAGE)
                rare, open_pairs = number == 0, at < 0
                asked = np.concatenate([keys[open_pairs], _word_keys(word[rare])])
                waiting.append((asked, row[first + np.concatenate([text[open_pairs], text[rare]])]))
                if sum(len(w[0]) for w in waiting) >= _PACKED:
                    yield send()
        if sum(len(w[0]) for w in waiting):
            yield send()

    return docs.mapInArrow(run, _MESSAGE_SQL)


def _answer(messages: DataFrame, numbering: _Numbering, values: _Values) -> DataFrame:
    """Sums of texts, from messages sorted by part and kind.  Tasks hold the values of one part at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, found, table = None, [], None
        for r in (r for batch in batches for i in range(len(batch)) for r in batch.slice(i, 1).to_pylist()):
            if r["part"] != part:
                part, found, table = r["part"], [], None
            if r["kind"] == _SUMS:
                yield pa.ipc.read_record_batch(pa.py_buffer(r["keys"]), _TEXTS)
            elif r["kind"] == _NEAR:
                keys, n, tables = _near_pairs(r["keys"], r["n"], r["tables"])
                found.append((keys, values.of_near(*numbering.words(part, keys), n, tables), np.zeros(len(keys))))
            elif r["kind"] == _FAR:
                found.append((_unpack_sorted(r["keys"]), unpack(r["n"], np.float64), unpack(r["tables"], np.float64)))
            elif found:
                if table is None:
                    table = [np.concatenate(x) for x in zip(*found)]
                    order = np.argsort(table[0], kind="stable")
                    table = [x[order] for x in table]
                at = places(table[0], _unpack_sorted(r["keys"]))
                text, at = unpack(r["n"])[at >= 0], at[at >= 0]
                sums = [np.bincount(text, weights) for weights in (None, table[2][at] > 0, table[2][at], table[1][at])]
                texts = np.flatnonzero(sums[0])
                none = np.zeros(len(texts), np.int64)
                columns = [r["first"] + texts, none, sums[1][texts].astype(np.int64), sums[2][texts], sums[3][texts]]
                row, *columns = (pa.array(c) for c in columns)
                yield pa.RecordBatch.from_arrays([row, pa.nulls(len(texts), pa.int64()), *columns], schema=_TEXTS)

    return messages.mapInArrow(run, _TEXTS_SQL)


def _frequent_pairs(model: WordModel, values: _Values) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys of the most frequent pairs of numbered words, and what they add to the model's score."""
    least, numbering = max(2, model.tokens * FREQUENT_SHARE), model.numbering

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, n, tables = _near_pairs(row["keys"], row["n"], row["tables"])
                often = n >= least
                context, word = numbering.words(row["part"], keys[often])
                gain = values.of_near(context, word, n[often], tables[often])
                yield pa.RecordBatch.from_arrays([pa.array(context * numbering.size + word), pa.array(gain)], ["key", "gain"])

    found = model.near.where("n is not null").mapInArrow(run, "key bigint, gain double").toArrow().sort_by("key")
    return found.column("key").to_numpy().view(np.uint64), found.column("gain").to_numpy()


def score(spark: SparkSession, docs: DataFrame, model: WordModel, words: DataFrame) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of every text.

    ``score`` is the model's log10 probability of the text with its end;
    ``base_score`` that of single words with 0.1 added to each count.  Null
    and empty texts consist of their end only.  Every row of ``docs`` gives one
    row, also if it repeats a doc_id or has none.  Without training texts all words are unknown.
    """
    common = model.common
    once = words.where("n = 1").select(F.lit(1.0), "backoff", "unigram").first() or (1.0, 1.0, 1.0)
    values = _Values(model.discount, model.unseen, _by_number(words, common, "n", "backoff", "unigram"), tuple(once))
    # Stored, so that Spark knows its size before it chooses a join.
    folder = job_dir(spark, "rare_words")
    words.where((F.col("n") > 1) & ~_numbered("word", common)).write.parquet(folder)
    rows = _value_rows(model, words, spark.read.schema(words.schema).parquet(folder))
    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    messages = model.near.select("part", F.lit(_NEAR).alias("kind"), F.lit(None).cast("long").alias("first"), "keys", "n", "tables")
    messages = messages.unionAll(_far_values(rows, values, model.parts)).unionAll(_ask(docs, model, values, _frequent_pairs(model, values)))
    sums = _answer(messages.repartition("part").sortWithinPartitions("part", "kind"), model.numbering, values)
    unknown = math.log10(0.1 / (model.tokens + 0.1 * (model.distinct + 1)))
    scored = sums.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum("n_known").alias("n_known"),
        F.sum("base").alias("base_score"),
        F.sum("gain").alias("score"),
    )
    return scored.select(
        "doc_id",
        "n_tokens",
        "n_known",
        (F.col("base_score") + F.col("n_tokens") * unknown).alias("base_score"),
        (F.col("score") + F.col("n_tokens") * math.log10(model.unseen)).alias("score"),
    )
