import base64
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablekit.llm import byte_bpe, token_counts

ALPHABET = [*" \t\n\r\x0b\x1c\x85\xa0 　abcst's'LL 12½٣Ⅷéß漢한😀_-!?​﻿́", "don't", "<|endoftext|>", "İ", "Σ"]
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def made_up_texts(n):
    draw = random.Random(3)
    return ["".join(draw.choices(ALPHABET, k=draw.randint(0, 40))) for _ in range(n)]


@pytest.fixture(scope="module")
def ranks(spark, vocabularies):
    return byte_bpe.read_file(spark, f"{vocabularies}/byte_bpe_50k.tiktoken")


def test_every_piece_encodes_as_the_reference_tokenizer_does(ranks):
    import tiktoken

    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
    shift = byte_bpe.hash_shifts(ranks)
    for text in [*made_up_texts(3_000), "x" * 3_000, "ab " * 2_000]:
        ids = byte_bpe.encode_text(text, ranks, shift)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert byte_bpe.decode_ids(ids, ranks) == text.encode()


def test_perfect_hash_fills_every_slot_once():
    keys = [str(i).encode() for i in range(5_000)]
    found = byte_bpe.PerfectHash(keys)
    assert sorted(found.slot.tolist()) == list(range(5_000))
    assert [found.probe(k) for k in keys] == found.slot.tolist()


def test_round_trip_keeps_rows_and_columns(odd_documents, ranks):
    docs = odd_documents.withColumn("ids", F.lit("to be replaced"))
    rows = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    assert len(rows) == docs.count()
    assert all(bytes(r["decoded"]) == (r["text"] or "").encode() for r in rows)
    assert byte_bpe.encode(docs.limit(0), ranks).count() == 0


def test_counts_equal_whole_text_encoding_and_come_from_the_cache(spark, documents, vocabularies, scratch):
    from tokenizers import Tokenizer

    definition = byte_bpe.read_file(spark, f"{vocabularies}/word_bpe_49k.json")
    library = Tokenizer.from_buffer(definition)
    texts = [*made_up_texts(300), None, "", "Twice  the same", "Twice the\nsame "]
    docs = documents([(i, t, "en", "a") for i, t in enumerate(texts)])
    cache = f"{scratch}/counts"
    counted = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(spark, docs, definition, cache).collect()}
    assert counted == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    stored = spark.read.parquet(cache)
    known = stored.count()
    assert known == stored.select("digest").distinct().count()
    more = documents([(1, "Twice the same", "en", "a"), (2, "never seen before", "en", "a")])
    assert token_counts.count_tokens(spark, more, definition, cache).count() == 2
    assert spark.read.parquet(cache).count() == known + 1
    assert token_counts.count_tokens(spark, docs.limit(0), definition, f"{scratch}/none").count() == 0


def test_tokenizer_that_keeps_white_space_is_refused(spark, vocabularies):
    with pytest.raises(ValueError):
        token_counts.check_splits_at_space(byte_bpe.read_file(spark, f"{vocabularies}/byte_bpe_50k.json"))
