"""Repeated lines against a comparison of all pairs of lines."""

import random

from sheetfold.llm.line_dedup import repeated_document_lines, repeated_lines, without_repeated_lines


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(docs, min_words=8):
    lines = sorted({((d is not None, d or 0), n, line.strip(" \t\r")) for d, t in docs for n, line in enumerate((t or "").split("\n"))})
    lines, out = [x for x in lines if x[2]], {}
    for i, (d, n, line) in enumerate(lines):
        words = line.split(" ")
        for e, m, other in lines[:i]:
            if line == other or len(words) >= min_words <= len(other.split(" ")) and one_edit(words, other.split(" ")):
                out[d[1] if d[0] else None, n] = (e[1] if e[0] else None, m)
                break
    return out


def made_up_documents():
    """Lines of random words made up for the test, with edits, repeats, blanks and one very long line."""
    rnd = random.Random(2)
    bases = [[rnd.choice("abcdefg") + rnd.choice("hijé") for _ in range(n)] for n in (3, 7, 8, 9, 9, 12, 20, 300)]
    docs = []
    for i in range(70):
        lines = []
        for _ in range(rnd.randrange(7)):
            line = list(rnd.choice(bases))
            for _ in range(rnd.choice([0, 0, 1, 1, 2])):
                at = rnd.randrange(len(line))
                line[at:at + rnd.randrange(2)] = [rnd.choice("xyz")] * rnd.randrange(2)
            lines.append(rnd.choice(["", " ", "\t"]) + " ".join(line) + rnd.choice(["", "\r"]))
        docs.append((i, "\n".join(lines + [""] * rnd.randrange(2))))
    return docs + [(100, None), (101, ""), (102, "\n\n"), (5, docs[5][1]), (None, docs[6][1])]


def test_matches_comparison_of_all_lines(spark):
    docs = made_up_documents()
    documents = spark.createDataFrame([(t, d, 1, "k") for d, t in docs], "text string, doc_id long, line_no int, gone string").repartition(3)
    got, want = {(r.doc_id, r.line_no): (r.kept_doc_id, r.kept_line_no) for r in repeated_lines(documents).collect()}, plain(docs)
    assert got == want and len(got) > 50
    texts = sorted(((r.doc_id, r.text) for r in without_repeated_lines(documents).collect()), key=str)
    assert texts == sorted(((d, t and "\n".join(x for n, x in enumerate(t.split("\n")) if (d, n) not in want)) for d, t in docs), key=str)
    assert without_repeated_lines(documents).columns == documents.columns
    assert repeated_lines(documents.limit(0)).count() == 0


def test_tiny_corpus(spark, tiny_dir):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{tiny_dir}/documents.parquet").collect()]
    assert {(r.doc_id, r.line_no): (r.kept_doc_id, r.kept_line_no) for r in repeated_document_lines(spark, tiny_dir).collect()} == plain(docs)
