"""The audit against a plain count of every term in every source."""

import random
import re
from collections import Counter, defaultdict

from sheetfold.llm import source_divergence as module
from sheetfold.llm.source_divergence import document_sources, source_divergence

COLUMNS = ["lang", "source", "part", "item", "value", "rank"]


def plain(rows, least=10, top=10):
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = []
    for lang, source in groups:
        kept = [t for t, n in docs[lang].items() if n >= least]
        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}
        def f(p, q):
            return (p - q) ** 2 // (p + q)
        everywhere = Counter()
        for (x, _), count in counts.items():
            if x == lang:
                everywhere.update(count)
        p, q = shares(counts[lang, source]), shares(everywhere)
        pairs = []
        for x, other in groups:
            if x == lang and other != source:
                r = shares(counts[lang, other])
                pairs.append((other, sum(f(p[t], r[t]) for t in kept)))
        terms = [(t, f(p[t], q[t])) for t in kept if counts[lang, source][t] and p[t] > q[t]]
        for part, items, last in (("pair", pairs, len(pairs)), ("term", terms, top)):
            items.sort(key=lambda x: (-x[1], x[0].encode()))
            out += [(lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(items[:last])]
    return sorted(out)


def test_small_texts(spark, monkeypatch):
    """Texts made up for the test: shared and own words, odd letters, nulls, repeated rows, groups without terms."""
    monkeypatch.setattr(module, "TASK_TERMS", 20)  # counters are passed on many times
    rnd = random.Random(4)
    words = ["The", "the", "ÉTÉ", "été", "中文", "a1b", "x_y", "İ", "🙂", "don't", "�", "zz", "Zz"] + [f"w{c}{c}" for c in "abcdefghij"]
    rows = [(" ".join(rnd.choices(words, k=rnd.randint(0, 30))), rnd.choice(["en", "fr", None, ""]), rnd.choice(["s1", "s2", "s3", "s4", None])) for _ in range(400)]
    rows += [(None, "en", "empty"), ("", "en", "empty2"), ("12 34", "xx", "a"), (None, "xx", "b")] + [("rare the", "de", "only")] * 12
    df = spark.createDataFrame([(i, *r, 7, 8) for i, r in enumerate(rows)], "term long, text string, lang string, source string, n int, value int").repartition(5)
    assert sorted(map(tuple, source_divergence(df).select(COLUMNS).collect())) == plain(rows)
    assert source_divergence(df.limit(0)).count() == 0


def test_documents(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text", "lang", "source").collect()]
    assert sorted(map(tuple, document_sources(spark, small_dir).select(COLUMNS).collect())) == plain(rows)
