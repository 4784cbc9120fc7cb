"""Packed sequences must hold every document once, without gaps, and be few."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from sheetfold.llm.packing import load_encoder, pack_documents, packed_sequences, plan_sequences

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made up for the test: special tokens in texts, odd white space and scripts.
ODD = ["", " ", "a  b\n\n c\t", "x<|endoftext|>y", "don't 123abc 中文 é́ 🙂", "\x00\x1f 　z", "!!!..  ??", "Ǆ ١٢ ⅷ"]


def test_ids_equal_the_tokenizers_library():
    encode, library = load_encoder(PATH), Tokenizer.from_file(PATH)
    for text in [*ODD, "a" + " " * 1_000_000 + "b"]:
        assert encode(text) == library.encode(text, add_special_tokens=False).ids, text


def test_plan_holds_all_lengths_and_wastes_little():
    rnd = random.Random(3)
    for shape in (lambda: rnd.randint(1, 100), lambda: min(100, int(rnd.paretovariate(1) * 5)), lambda: rnd.randint(30, 70), lambda: 51):
        histogram = Counter(shape() for _ in range(5000))
        plan = plan_sequences(histogram, 100)
        held = Counter()
        for kind, n in plan:
            assert sum(kind) <= 100 and n > 0
            for length in kind:
                held[length] += n
        assert held == histogram
        least = max(-(-sum(k * v for k, v in histogram.items()) // 100), sum(v for k, v in histogram.items() if k > 50))
        assert sum(n for _, n in plan) <= 1.04 * least + 1
    assert plan_sequences({}, 100) == []


def check(packed, docs):
    library, pieces, places = Tokenizer.from_file(PATH), defaultdict(list), defaultdict(list)
    for r in packed.collect():
        pieces[r.doc_id].append((r.start, r.piece, r.length, r.ids_crc32))
        places[r.sequence_id].append((r.offset, r.length))
    want = defaultdict(list)
    for doc_id, text in docs:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at, piece = 0, 0
        while at < len(ids):
            end = at + ((len(ids) - at - 1) % 2048 + 1 if not piece else 2048)
            want[doc_id].append((at, piece, end - at, zlib.crc32(ids[at:end].tobytes())))
            at, piece = end, piece + 1
    assert {k: sorted(v) for k, v in pieces.items()} == {k: sorted(v) for k, v in want.items()}
    for row in places.values():
        end = 0
        for offset, length in sorted(row):
            assert offset == end
            end += length
        assert end <= 2048
    return len(places), sum(x[2] for v in want.values() for x in v)


def test_documents(spark):
    docs = [(i, t) for i, t in enumerate(ODD)] + [(50, None), (1, "a b"), (1, "a b"), (None, "x")] + [(60 + i, "word " * (700 * i)) for i in range(9)]
    check(pack_documents(spark.createDataFrame([(t, i, 1) for i, t in docs], "text string, doc_id long, length int").repartition(3)), docs)
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_small_corpus(spark, small_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    sequences, tokens = check(packed_sequences(spark, small_dir), docs)
    assert sequences <= 1.02 * tokens / 2048 + 1
