"""Winnowed contamination search against a plain search for every window."""

import random
import re

from sheetfold.llm.decontamination import contamination_report, find_contamination

WORD = re.compile(r"[a-z0-9\x80-\U0010ffff]+")


def plain(text, items, window=13):
    doc = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    hit, names = set(), set()
    for item_id, item in items:
        own = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in item or ""))
        n = min(window, len(own))
        wanted = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if n else set()
        for i in range(len(doc) - n + 1):
            if tuple(doc[i:i + n]) in wanted:
                hit.update(range(i, i + n))
                names.add(str(item_id))
    return len(doc), len(hit), sorted(names), bool(hit) and 20 * len(hit) >= len(doc)


def test_matches_plain_search(spark):
    """Texts are random words made up for the test, with shared, cut and repeated passages."""
    rnd = random.Random(5)
    vocabulary = ["a", "b", "Été", "x1", "Naïve", "the", "of", "z"]
    def say(n):
        return " ".join(rnd.choice(vocabulary) for _ in range(n))
    items = [(i, say(n)) for i, n in enumerate([40, 13, 14, 30, 5, 7, 12])] + [(7, None), (8, ""), (9, "a " * 30), (None, say(20))]
    docs = [(0, None), (1, ""), (2, "!?"), (3, items[0][1]), (3, items[0][1]), (4, items[0][1][:60]), (5, "a " * 50), (None, items[3][1])]
    for i in range(60):
        item = rnd.choice(items[:7])[1].split()
        cut = rnd.randrange(len(item))
        docs.append((10 + i, say(rnd.randrange(60)) + "-- " + "; ".join(item[cut:]).upper() + "\n" + say(rnd.randrange(300))))
    benchmark = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, doc_id int")
    documents = spark.createDataFrame([(t, i, "x") for i, t in docs], "text string, doc_id long, item_id string").repartition(3)
    got = sorted(((r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in find_contamination(documents, benchmark).collect()), key=str)
    want = sorted(((i, *plain(t, [(j, x) for j, x in items])) for i, t in docs), key=str)
    assert got == want
    assert any(r[-1] for r in got)


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in find_contamination(documents, benchmark).collect()] == [(1, 2, 0, [], False)]
    assert find_contamination(documents.limit(0), benchmark).count() == 0


def test_report_counts_every_document(spark, tiny_dir):
    report = contamination_report(spark, tiny_dir)
    assert report.count() == spark.read.parquet(f"{tiny_dir}/documents.parquet").count()
    assert report.where("contaminated").count() > 0
