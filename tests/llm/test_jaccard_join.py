"""Groups of similar documents against a comparison of all pairs."""

import random

import pytest

from sheetfold.llm import jaccard_join
from sheetfold.llm.jaccard_join import near_duplicate_groups, similar_groups


def plain_groups(docs, size=5):
    sets = []
    for _, text in docs:
        said = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for c in "\t\n\x0b\x0c\r":
            said = said.replace(c, " ")
        w = [x for x in said.split(" ") if x]
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    root = list(range(len(docs)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(docs)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * (len(sets[i]) + len(sets[j]) - both):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(docs):
        if doc_id is not None:
            least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    return sorted(((d, len(s), least.get(find(i), d)) for i, ((d, _), s) in enumerate(zip(docs, sets))), key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_comparison_of_all_pairs(spark, seed):
    """Texts are random words made up for the test: copies with edits, cut copies, shared passages."""
    rnd = random.Random(seed)

    def say(n):
        return [rnd.choice("abcdefghij") + rnd.choice("klmnopéÉ") for _ in range(n)]

    bases, passage = [say(rnd.choice([3, 6, 40, 90, 200])) for _ in range(12)], say(30)
    docs = [(0, None), (1, ""), (2, " \n"), (None, "a b c"), (3, "A b\tc"), (3, "x y"), (4, "x y")]
    for i in range(160):
        text = list(rnd.choice(bases))
        for _ in range(rnd.choice([0, 0, 1, 2, 3, 5])):
            text[rnd.randrange(len(text))] = say(1)[0]
        if rnd.random() < 0.3:
            text = text[:rnd.randrange(len(text) + 1)]
        if rnd.random() < 0.3:
            text += passage + say(rnd.randrange(12))
        docs.append((rnd.randrange(10_000), " ".join(text)))
    documents = spark.createDataFrame([(t, d, 5) for d, t in docs], "text string, doc_id long, n int").repartition(4)
    assert sorted(map(tuple, similar_groups(documents).collect()), key=str) == plain_groups(docs)


@pytest.mark.parametrize("seed", [3, 4])
def test_heavily_edited_copies_of_one_text(spark, seed):
    """Most copies, made up for the test, are unlike the source, but some of them have close copies of their own."""
    rnd = random.Random(seed)
    source, docs = [f"w{i}" for i in range(240)], []

    def edited(text, share):
        return [f"e{rnd.randrange(10 ** 6)}" if rnd.random() < share else w for w in text]

    for _ in range(90):
        copy = edited(source, rnd.choice([0.01, 0.03, 0.06, 0.1]))
        copy = copy[:rnd.choice([240, 240, 225, 200, 160])] + rnd.choice([[], [], [f"own{rnd.randrange(4)}-{i}" for i in range(90)]])
        docs += [(rnd.randrange(10 ** 6), " ".join(edited(copy, 0.01))) for _ in range(rnd.choice([1, 1, 3]))]
    documents = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    groups = plain_groups(docs)
    assert 10 < len({g for *_, g in groups}) < len(docs)
    assert sorted(map(tuple, similar_groups(documents).collect()), key=str) == groups


def test_unlike_parts_of_one_text_are_not_compared_pair_by_pair(spark, monkeypatch):
    """Texts made up for the test: the whole source, and random halves of its lines, of which only a few have a close copy."""
    rnd, compared, overlaps = random.Random(5), [], jaccard_join.overlaps
    lines = [[f"w{i}-{k}" for k in range(12)] for i in range(30)]
    texts = [lines] + [[line for line in lines if rnd.random() < 0.5] for _ in range(80)]
    texts += [[*text[:-1], text[-1][:-2]] for text in texts[1:9]]
    docs = [(i, " ".join(w for line in text for w in line)) for i, text in enumerate(texts)]

    def counted(pairs, sets):
        compared.append(pairs.count())
        return overlaps(pairs, sets)

    monkeypatch.setattr(jaccard_join, "overlaps", counted)
    documents = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    assert sorted(map(tuple, similar_groups(documents).collect()), key=str) == plain_groups(docs)
    assert sum(compared) < 4 * len(docs)


def test_long_patterned_words_differ(spark):
    """Words made up for the test: each letter by the parity of its place's binary digits, and the same with letters swapped."""
    word = "".join("ab"[bin(i).count("1") % 2] for i in range(1024))
    docs = [(1, word), (2, word.translate(str.maketrans("ab", "ba"))), (3, word.upper())]
    documents = spark.createDataFrame(docs, "doc_id long, text string")
    assert sorted(map(tuple, similar_groups(documents).collect())) == [(1, 1, 1), (2, 1, 2), (3, 1, 1)]


def test_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_tiny_corpus(spark, tiny_dir):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{tiny_dir}/documents.parquet").collect()]
    assert sorted(map(tuple, near_duplicate_groups(spark, tiny_dir).collect()), key=str) == plain_groups(docs)
