"""Token ids against the tiktoken library, and the way back to the text."""

import hashlib
import os
import random

import tiktoken
from pyspark.sql import functions as F

from sheetfold.llm import byte_tokens
from sheetfold.llm.byte_tokens import WORD_PATTERN, cut_chunks, decode_tokens, document_tokens, encode_texts, load_ranks, stitch, with_word_starts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
LIBRARY = tiktoken.Encoding("library", pat_str=WORD_PATTERN, mergeable_ranks=load_ranks(PATH), special_tokens={})


def odd_texts():
    """Texts made up for the test: special tokens, odd white space, scripts without spaces, long runs."""
    rnd = random.Random(5)
    mixed = "".join(rnd.choices(["word", " ", "  ", "\n", "\t ", "'s", "don't", "123", "!?", "中文字", "é́", "🙂", "　", "\x1c", "<|endoftext|>", " the"], k=3000))
    return ["", " ", "\n\n", "x<|endoftext|>y", "a" * 700, " " * 900 + "b", "中" * 900, mixed, mixed * 2, "ab " * 40 + " " * 500 + "cd " * 200, None]


def test_chunks_give_the_same_ids(spark, monkeypatch):
    monkeypatch.setattr(byte_tokens, "CHUNK_CHARS", 128)
    monkeypatch.setattr(byte_tokens, "OVERLAP_CHARS", 32)
    rows = [*enumerate(odd_texts()), (7, "repeated id"), (None, "no id " * 100), (None, "no id " * 100)]
    df = spark.createDataFrame([(t, i, 1, 2) for i, t in rows], "text string, doc_id long, ids int, chunk int").repartition(3)
    got = decode_tokens(encode_texts(df)).collect()
    key = lambda r: (str(r[0]), r[1])
    assert sorted(((r.doc_id, r.ids) for r in got), key=key) == sorted(((i, LIBRARY.encode_ordinary(t or "")) for i, t in rows), key=key)
    assert sorted((str(r.doc_id), bytes(r.decoded)) for r in got) == sorted((str(i), (t or "").encode()) for i, t in rows)
    assert encode_texts(df.limit(0)).count() == 0
    # Long texts with spaces really are encoded in many pieces.
    pieces = stitch(with_word_starts(cut_chunks(df.where("doc_id = 8").select("doc_id", "text"))))
    assert pieces.count() > 20 and pieces.agg(F.sum(F.length("text"))).first()[0] == len(odd_texts()[8])


def test_long_white_space(spark):
    text = "a" + " " * 1_000_000 + "b c"
    row = encode_texts(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.ids == [*LIBRARY.encode_ordinary("a"), *LIBRARY._core_bpe.encode_single_piece(b" " * 999_999), *LIBRARY.encode_ordinary(" b c")]


def test_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    want = []
    for doc_id, text in docs:
        ids = LIBRARY.encode_ordinary(text or "")
        want.append((doc_id, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(map(tuple, document_tokens(spark, small_dir).collect())) == sorted(want)
