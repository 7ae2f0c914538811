"""Byte-level BPE: texts to token ids and back.

A text is cut into pieces by the vocabulary's split pattern.  A piece that is
itself a token is found in one probe of a minimal perfect hash over the
vocabulary; any other piece starts as linked bytes, and a heap yields the
neighbours whose merge has the lowest rank until none can merge.

Ids are stored as little-endian unsigned 32-bit integers in one binary value
per text, the layout that training jobs read from disk.
"""

from __future__ import annotations

import base64
import functools
import heapq
import re
import struct
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

# Pieces whose ids a task remembers before it starts afresh, and their longest.
REMEMBERED_PIECES = 250_000
REMEMBERED_LENGTH = 64
# Rows whose ids are held at once; with long texts, a whole Arrow batch takes much memory.
ROWS_AT_ONCE = 500

_MASK = (1 << 64) - 1
_STEP = 0x9E3779B97F4A7C15
_MIX = 0xD6E8FEB86659FD93


@functools.cache
def _split_pattern(last: int) -> re.Pattern:
    """Contractions, letters, numbers and other signs, each with at most one
    space before it; white space keeps its last character for the next piece.

    The classes of letters and numbers up to code point ``last`` are spelled
    out from the Unicode tables, because the standard ``re`` module has no
    names for them.  Letters stand first, being most frequent; no other
    branch can match where they do.
    """

    def ranges(kind: str) -> str:
        codes = np.array([c for c in range(last + 1) if unicodedata.category(chr(c))[0] == kind])
        cuts = np.flatnonzero(np.diff(codes) != 1)
        firsts, lasts = codes[np.r_[0, cuts + 1]], codes[np.r_[cuts, -1]]
        return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(firsts.tolist(), lasts.tolist()))

    letter, number = ranges("L"), ranges("N")
    # White space of the Unicode property; ``re`` would also count four control characters.
    space = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
    return re.compile(
        f" ?[{letter}]+|'(?:[stmd]|re|ve|ll)| ?[{number}]+| ?[^{space}{letter}{number}]+"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    )


_BEYOND_FIRST_PLANE = re.compile("[\U00010000-\U0010ffff]")


def split_text(text: str) -> list[str]:
    """The pieces of a text.  Short character classes match several times faster."""
    last = 0x7F if text.isascii() else sys.maxunicode if _BEYOND_FIRST_PLANE.search(text) else 0xFFFF
    return _split_pattern(last).findall(text)


class PerfectHash:
    """Places n different keys in n slots, each found by one probe.

    Keys fall into small buckets; starting with the fullest, each bucket gets
    the first displacement that puts all its keys in free slots.  Finding the
    displacements takes seconds, using known ones (``shift``) does not.
    """

    def __init__(self, keys: list[bytes], shift: np.ndarray | None = None, per_bucket: int = 4):
        self.n, self.buckets = len(keys), len(keys) // per_bucket + 1
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, self.n)
        bucket = (hashes % np.uint64(self.buckets)).astype(np.int64)
        self.shift = self._find_shifts(hashes, bucket) if shift is None else shift
        self.slot = self._place(hashes, self.shift[bucket])
        self._shift = self.shift.tolist()

    def _find_shifts(self, hashes: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        shift = np.zeros(self.buckets, np.uint64)
        order = np.argsort(bucket, kind="stable")
        sizes = np.bincount(bucket, minlength=self.buckets)
        ends = np.cumsum(sizes)
        free = np.ones(self.n, bool)
        for b in np.argsort(-sizes, kind="stable"):
            if not sizes[b]:
                break
            members = order[ends[b] - sizes[b] : ends[b]]
            low, tries = 0, 16
            while True:
                shifts = np.arange(low, low + tries, dtype=np.uint64)
                places = self._place(hashes[members][None, :], shifts[:, None])
                fits = free[places].all(axis=1)
                if len(members) > 1:
                    ranked = np.sort(places, axis=1)
                    fits &= (ranked[:, 1:] != ranked[:, :-1]).all(axis=1)
                if fits.any():
                    first = int(fits.argmax())
                    shift[b] = shifts[first]
                    free[places[first]] = False
                    break
                low, tries = low + tries, min(tries * 4, 16_384)
        return shift

    def _place(self, hashes: np.ndarray, shifts: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            x = hashes + shifts * np.uint64(_STEP)
            x = (x ^ (x >> np.uint64(32))) * np.uint64(_MIX)
        return ((x ^ (x >> np.uint64(29))) % np.uint64(self.n)).astype(np.int64)

    def probe(self, key: bytes) -> int:
        """The slot of ``key`` if it is one of the keys; else any slot."""
        h = xxhash.xxh3_64_intdigest(key)
        x = (h + self._shift[h % self.buckets] * _STEP) & _MASK
        x = ((x ^ (x >> 32)) * _MIX) & _MASK
        return (x ^ (x >> 29)) % self.n


def _tokens(ranks: bytes) -> dict[bytes, int]:
    rows = (line.split() for line in ranks.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in rows}


@functools.lru_cache(maxsize=2)
def hash_shifts(ranks: bytes) -> bytes:
    """Displacements of the vocabulary's perfect hash, found once and sent with the tasks."""
    return PerfectHash(list(_tokens(ranks))).shift.tobytes()


@functools.lru_cache(maxsize=2)
def _bytes_of(ranks: bytes) -> dict[int, bytes]:
    return {i: token for token, i in _tokens(ranks).items()}


class Vocabulary:
    """Token ids of pieces."""

    def __init__(self, ranks: bytes, shift: bytes):
        ids = _tokens(ranks)
        tokens = list(ids)
        self.hash = PerfectHash(tokens, np.frombuffer(shift, np.uint64))
        self.at: list[tuple[bytes, int]] = [(b"", 0)] * len(tokens)
        for token, slot in zip(tokens, self.hash.slot.tolist()):
            self.at[slot] = (token, ids[token])
        self.single = [ids[bytes([b])] for b in range(256)]
        # Two neighbouring tokens merge when their joined bytes are a token.
        self.merged = {
            ids[token[:k]] << 32 | ids[token[k:]]: i
            for token, i in ids.items()
            for k in range(1, len(token))
            if token[:k] in ids and token[k:] in ids
        }

    def whole(self, piece: bytes) -> int | None:
        token, i = self.at[self.hash.probe(piece)]
        return i if token == piece else None

    def merge(self, piece: bytes) -> list[int]:
        ids, n, rank_of, push = [*map(self.single.__getitem__, piece)], len(piece), self.merged.get, heapq.heappush
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        # Rank at which each token would merge with the next one; -1 if never.
        ranks = [rank_of(a << 32 | b, -1) for a, b in zip(ids, ids[1:])] + [-1]
        heap = [rank << 32 | i for i, rank in enumerate(ranks) if rank >= 0]
        heapq.heapify(heap)
        while heap:
            first = heapq.heappop(heap)
            i, rank = first & 0xFFFFFFFF, first >> 32
            if ranks[i] != rank:
                continue  # the token or its neighbour has merged otherwise meanwhile
            j = after[i]
            k = after[i] = after[j]
            ids[i], ids[j], ranks[j] = rank, -1, -1
            if k < n:
                before[k] = i
                ranks[i] = new = rank_of(rank << 32 | ids[k], -1)
                if new >= 0:
                    push(heap, new << 32 | i)
            else:
                ranks[i] = -1
            h = before[i]
            if h >= 0:
                ranks[h] = new = rank_of(ids[h] << 32 | rank, -1)
                if new >= 0:
                    push(heap, new << 32 | h)
        return [i for i in ids if i >= 0]


class _Pieces(dict):
    """Packed ids of each piece met so far."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        raw = piece.encode()
        whole = self.vocabulary.whole(raw)
        ids = self.vocabulary.merge(raw) if whole is None else [whole]
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= REMEMBERED_LENGTH:
            self[piece] = packed
        return packed


@functools.lru_cache(maxsize=2)
def _pieces(ranks: bytes, shift: bytes) -> _Pieces:
    return _Pieces(Vocabulary(ranks, shift))


def encode_text(text: str, ranks: bytes, shift: bytes) -> bytes:
    pieces = _pieces(ranks, shift)
    if len(pieces) > REMEMBERED_PIECES:
        pieces.clear()
    return b"".join(map(pieces.__getitem__, split_text(text)))


def decode_ids(ids: bytes, ranks: bytes) -> bytes:
    return b"".join(map(_bytes_of(ranks).__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_file(spark: SparkSession, path: str) -> bytes:
    """The content of a vocabulary file (for ranks: a base64 token and its rank per line).  It
    has a fixed size of about a megabyte, so it travels with the tasks."""
    if "://" not in path:
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


def _with_binary(df: DataFrame, column: str, out: str, convert, forget=lambda: None, keep: bool = True) -> DataFrame:
    """``df`` with binary column ``out`` computed from ``column``, which stays only
    if ``keep``; ``forget`` runs after each partition."""
    df = df.drop(out) if out != column else df
    kept = [c for c in df.columns if keep or c != column]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(low, ROWS_AT_ONCE)
                made = pa.array([convert(v.as_py()) for v in part.column(column)], pa.binary())
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), made], [*kept, out])
        forget()

    return df.mapInArrow(run, StructType([*(df.schema[c] for c in kept), StructField(out, BinaryType())]))


def encode(docs: DataFrame, ranks: bytes, text: str = "text", ids: str = "ids", keep_text: bool = True) -> DataFrame:
    """Adds the token ids of every text, which itself need not be returned (``keep_text``).

    Null and empty texts have no tokens (an empty value).  Strings of special
    tokens are ordinary text.  A column already called ``ids`` is replaced;
    all others, repeated rows included, pass unchanged.
    """
    shift = hash_shifts(ranks)
    # Workers outlive their tasks; what they remember would stay in memory.
    forget = lambda: _pieces(ranks, shift).clear()
    return _with_binary(docs, text, ids, lambda t: encode_text(t or "", ranks, shift), forget, keep_text)


def decode(tokens: DataFrame, ranks: bytes, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Adds the bytes that the ids stand for, as ``out``; null ids give none."""
    return _with_binary(tokens, ids, out, lambda v: decode_ids(v or b"", ranks))


def n_tokens(ids: str = "ids"):
    return (F.octet_length(ids) / 4).cast("long")
