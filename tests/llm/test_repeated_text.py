"""Repeated strings against a dictionary of all of them."""

import hashlib
import random
from collections import Counter

from sheetfold.llm.repeated_text import LoserTree, front_code, read_run, repeated_document_text, without_repeated_text


def plain(docs, length=200):
    texts = [(t or "").encode() for _, t in docs]
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for (doc_id, _), t in zip(docs, texts):
        gone = bytearray(len(t) + 1)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(t, gone) if not g)
        spans = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(t)))
        out.append((doc_id, len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def test_loser_tree():
    rnd = random.Random(4)
    runs = [[(bytes(rnd.choices(b"ab", k=rnd.randrange(1, 12))), b"l", r, i) for i in range(rnd.randrange(1, 30))] for r in range(5)]
    rows = list(LoserTree([read_run(front_code(list(r))) for r in runs]))
    assert [r[0] for r in rows] == sorted(x[0] for r in runs for x in r)
    assert {(s, row[3], row[4]) for s, _, row in rows} == {(s, r, i) for run in runs for s, _, r, i in run}
    for (a, _, _), (b, shared, _) in zip(rows, rows[1:]):
        assert a[:shared] == b[:shared] and (a[shared:shared + 1] != b[shared:shared + 1] or a == b)
    assert list(LoserTree([])) == []


def test_matches_dictionary(spark):
    """Texts made up for the test: passages cut anywhere, joined, edited, periodic and non-ASCII."""
    rnd = random.Random(8)
    base = "".join(rnd.choice("abcdeé \nXx") for _ in range(6000))
    docs = [(0, None), (1, ""), (2, "a" * 199), (3, "b" * 200), (4, "c" * 201), (5, "ab" * 300), (6, "same " * 50), (6, "same " * 50), (None, base[:250])]
    for i in range(90):
        text = ""
        for _ in range(rnd.randrange(1, 4)):
            at = rnd.randrange(5500)
            text += base[at:at + rnd.choice([100, 190, 199, 200, 210, 320, 500])] + rnd.choice(["", "-", str(rnd.random()) * 9])
        docs.append((10 + i, text))
    documents = spark.createDataFrame([(t, i, 0, "k") for i, t in docs], "text string, doc_id long, doc int, kept string").repartition(3)
    got = [(*r[:4], hashlib.sha256(r.kept).hexdigest()) for r in without_repeated_text(documents).collect()]
    assert sorted(got, key=str) == plain(docs)
    assert without_repeated_text(documents.limit(0)).count() == 0


def test_tiny_corpus(spark, tiny_dir):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{tiny_dir}/documents.parquet").collect()]
    assert sorted(map(tuple, repeated_document_text(spark, tiny_dir).collect()), key=str) == plain(docs)
