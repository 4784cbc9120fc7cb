"""Link documents whose sets of word 5-grams are alike, and find the groups they form.

In any order of tokens that holds for all documents, two sets with a Jaccard similarity of t or
more share m tokens among the first n - ceil(t n) + m of each. The order puts rare tokens first,
by a sketch of token counts with a fixed size. Each document takes the m with the least
estimated cost: a longer prefix meets more documents, but asks for more shared tokens.

As m shared tokens are asked for, a document may leave out the m - 1 of its prefix tokens that
most documents turn out to have, and is still met by every similar one. Past the shorter prefix, a
pair can share no more tokens than that set has left, so its sizes say how many must be met.
A document with too many tokens of its own for any of those that a token brings leaves the token.

Equal sets count as one node. Nodes that share prefix tokens are first compared with one node
per token only, its hub: the one whose tokens are the most common, such as the source of many
edited copies. Whatever that links needs no more comparisons among itself. A node that is not
linked to its hub differs from it in some of the same tokens as every node like it, so it meets the
others around that hub only at such tokens, which few edited copies have in common, and only if a
short sketch of both sets leaves them a chance to be alike. Every other pair that lies in different
groups is compared if it shares enough prefix tokens. So no link between groups is missed, and a
large group of near copies does not yield all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetfold.llm.components import connected_components
from sheetfold.llm.textbatch import NON_SPACE, grams, mix, range_hashes, slices, words
from sheetfold.session import Scratch
from sheetfold.sources.tables import read_table

COUNTERS = 1 << 18  # of the sketch of token counts
BLOCK = 1 << 12
SHARE = 16  # the least m is one token more than this part of a set
LONGEST = 4  # and the largest so many times that
PARITIES = [f"parities_{i}" for i in range(8)]  # columns of 64 bits each


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's word n-grams (all its words, if fewer), and the text of each."""
    hashes, first = words(data, offsets, NON_SPACE)
    counts = np.diff(first)
    owner = np.repeat(np.arange(len(counts)), counts)
    found = grams(hashes, size)
    whole = np.arange(len(found)) + size <= first[1:][owner[:len(found)]]
    short = np.flatnonzero((counts > 0) & (counts < size))
    return (np.concatenate([found[whole], range_hashes(hashes, first[short], first[short + 1])]),
            np.concatenate([owner[:len(found)][whole], short]))


def distinct_sets(data: np.ndarray, offsets: np.ndarray, size: int,
                  weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct shingles in order of ``weights[token]``, then hash; where each text's
    begin, plus the end; and a hash of each whole set."""
    tokens, owner = shingles(data, offsets, size)
    keys = (tokens, owner) if weights is None else (tokens, weights[tokens % np.uint64(COUNTERS)], owner)
    order = np.lexsort(keys)
    tokens, owner = tokens[order], owner[order]
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (owner[1:] != owner[:-1])
    tokens, owner = tokens[new], owner[new]
    first = np.searchsorted(owner, np.arange(len(offsets)))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(tokens))])
    return tokens, first, mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64))


def describe_sets(documents: DataFrame, size: int) -> DataFrame:
    """Rows (doc_id, text_key, n, node) of all documents, and rows (block, counts) of the sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "text_key", "n", "node", "block", "counts"]
        counts, kind = np.zeros(COUNTERS, np.int64), pa.int64()
        for batch in batches:
            kind = batch.schema.field(0).type
            for row, end, data, offsets in slices(batch.column(1)):
                tokens, first, nodes = distinct_sets(data, offsets, size)
                counts += np.bincount((tokens % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
                n = np.diff(first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[row:end], batch.column(2)[row:end], pa.array(n), pa.array(nodes.view(np.int64), mask=n == 0),
                     pa.nulls(end - row, pa.int32()), pa.nulls(end - row, pa.binary())], names)
        blocks = COUNTERS // BLOCK
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(blocks, kind), *[pa.nulls(blocks, pa.int64())] * 3, pa.array(np.arange(blocks, dtype=np.int32)),
             pa.array([c.tobytes() for c in counts.reshape(blocks, BLOCK)], pa.binary())], names)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        run, f"doc_id {kind}, text_key long, n long, node long, block int, counts binary")


def token_counts(described: DataFrame) -> np.ndarray:
    """The sketch of all tasks together; its size is fixed, whatever the input."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
                                         ["block", "counts"])

    parts = described.where("block IS NOT NULL").select("block", "counts")
    total = np.zeros((COUNTERS // BLOCK, BLOCK), np.int64)
    for row in parts.repartition("block").mapInArrow(run, "block int, counts binary").collect():
        total[row.block] += np.frombuffer(row.counts, np.int64)
    return total.reshape(-1)


def prefix_tokens(documents: DataFrame, size: int, percent: int, counts: np.ndarray) -> DataFrame:
    """Rows (token, node, n, matches): the prefix of each set, once per task at most."""
    weights = (2 * np.log2(counts + 1)).astype(np.int64)
    # Documents to expect behind a token, beyond those of other tokens with the same counter.
    expected = np.maximum(0, counts - counts.mean() - 3 * np.sqrt(counts.mean())) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for *_, data, offsets in slices(batch.column(0)):
                tokens, first, nodes = distinct_sets(data, offsets, size, weights)
                n = np.diff(first)
                shortest = n - (percent * n + 99) // 100
                costs = np.concatenate([[0], np.cumsum(expected[(tokens % np.uint64(COUNTERS)).astype(np.int64)])])
                matches, least = np.ones(len(n), np.int64), np.full(len(n), np.inf)
                for times in range(1, LONGEST + 1):
                    m = 1 + times * (n // SHARE)
                    end = first[:-1] + np.minimum(n, shortest + m)
                    cost = (costs[end] - costs[first[:-1]]) / m + (end - first[:-1])
                    better = (cost < least) & (shortest + m <= n)
                    matches[better], least[better] = m[better], cost[better]
                fresh = np.zeros(len(n), bool)
                for i, node in enumerate(nodes.tolist()):
                    if n[i] and node not in seen:
                        seen.add(node)
                        fresh[i] = True
                length = np.where(fresh, shortest + matches, 0)
                owner = np.repeat(np.arange(len(n)), length)
                at = np.arange(len(owner)) - np.repeat(np.cumsum(length) - length, length) + first[owner]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(tokens[at].view(np.int64)), pa.array(nodes.view(np.int64)[owner]),
                     pa.array(n[owner].astype(np.int32)), pa.array(matches[owner].astype(np.int32))], ["token", "node", "n", "matches"])

    return documents.select("text").mapInArrow(run, "token long, node long, n int, matches int")


def whole_sets(documents: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """Rows (node, tokens): all shingles of the documents in ``wanted`` (doc_id, text_key)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *_, data, offsets in slices(batch.column(0)):
                tokens, first, nodes = distinct_sets(data, offsets, size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes.view(np.int64)), pa.array([tokens[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary())],
                    ["node", "tokens"])

    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    same = texts["doc_id"].eqNullSafe(wanted["doc_id"]) & (texts["text_key"] == wanted["text_key"])
    # The wanted documents grow with the corpus, so they are never broadcast.
    return texts.join(wanted.hint("merge"), same, "left_semi").select("text").mapInArrow(run, "node long, tokens binary")


def with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) with the tokens of both, before any other columns."""
    left, right = (sets.select(F.col("node").alias(x), F.col("tokens").alias(f"{x}_tokens")) for x in "ab")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "a_tokens", "b_tokens", *pairs.drop("a", "b").columns)


def overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Rows (a, b, a_n, b_n, shared): the sizes of both sets of each pair, and of what they share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.zeros((3, batch.num_rows), np.int64)
            for i, (a, b) in enumerate(zip(batch.column(2), batch.column(3))):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([a, b]))
                sizes[:, i] = len(a), len(b), (both[1:] == both[:-1]).sum()
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, sizes)], ["a", "b", "a_n", "b_n", "shared"])

    return with_sets(pairs, sets).mapInArrow(run, "a long, b long, a_n long, b_n long, shared long")


def least_common(n: int, hub_n: int, differing: int, apart: bool, percent: int) -> int:
    """How many of the ``differing`` tokens, in which a set of n tokens differs from its hub, any similar set has in common with it.

    Similar sets differ in at most (1 - t) / (1 + t) of their sizes' sum, and a set not linked to the hub differs from that in more.
    At least one of both is such a set: this one if it is ``apart``, else the other. So the result is never below 1.
    """
    whole, part = 100 + percent, 100 - percent
    sizes = np.arange(-(-percent * n // 100), 100 * n // percent + 1)
    others = np.maximum(np.abs(sizes - hub_n), differing - part * (n + sizes) // whole)
    if not apart:
        others = np.maximum(others, part * (sizes + hub_n) // whole + 1)
    return int((-((part * (n + sizes) - whole * (differing + others)) // (2 * whole))).min())


def parities(tokens: np.ndarray) -> np.ndarray:
    """Whether each of 512 parts of all tokens holds an odd number of these. Two sets differ in at least as many tokens as bits."""
    odd = np.bincount((tokens % np.uint64(64 * len(PARITIES))).astype(np.int64), minlength=64 * len(PARITIES)) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def differences(pairs: DataFrame, sets: DataFrame, percent: int, counts: np.ndarray) -> DataFrame:
    """Rows (hub, token, node, n, root, apart, parities): where each node a differs from its hub b, as far as similar nodes have to meet there.

    The order of these tokens is the same for all nodes around a hub: first those that the hub lacks, rare ones first, then
    those of the hub that the node lacks, common ones first, as few others lack them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, hub, a, b, root, apart in zip(*batch.columns):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                own, lacked = np.setdiff1d(a, b, assume_unique=True), np.setdiff1d(b, a, assume_unique=True)
                own, lacked = (x[np.lexsort((x, sign * counts[x % np.uint64(COUNTERS)]))] for x, sign in ((own, 1), (lacked, -1)))
                tokens = np.concatenate([own, lacked])
                tokens = tokens[:max(0, len(tokens) - least_common(len(a), len(b), len(tokens), apart.as_py(), percent) + 1)]
                same = [pa.array([x]).take(pa.array(np.zeros(len(tokens), np.int32)))
                        for x in (hub.as_py(), node.as_py(), len(a), root.as_py(), apart.as_py(), *parities(a).tolist())]
                yield pa.RecordBatch.from_arrays([same[0], pa.array(tokens.view(np.int64)), *same[1:]],
                                                 ["hub", "token", "node", "n", "root", "apart", *PARITIES])

    return with_sets(pairs, sets).mapInArrow(
        run, "hub long, token long, node long, n long, root long, apart boolean, " + ", ".join(f"{x} long" for x in PARITIES))


def similar_groups(documents: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the least doc_id of its group.

    Needs ``doc_id, text``. Words are parted by ASCII white space, ASCII capitals taken as
    small. Texts with fewer than ``size`` words are one shingle; null, empty and blank texts have none
    and are linked with nothing. Repeated rows each get their row. A null doc_id gives way to
    any other in its group.
    """
    scratch = Scratch(documents.sparkSession, "jaccard_join")
    described = scratch.store(describe_sets(documents, size), "described")
    rows = described.where("block IS NULL").select("doc_id", "text_key", "n", "node")
    token, node = Window.partitionBy("token"), Window.partitionBy("node")
    left_out, rest = f"(({percent} * {{0}}n + 99) div 100) div {SHARE}", f"(({percent} * {{0}}n + 99) div 100 - {{0}}matches)"
    counts = token_counts(described)
    prefixes = (prefix_tokens(documents, size, percent, counts)
                .withColumns({"met": F.count("*").over(token), "low": F.min("node").over(token), "high": F.max("node").over(token)})
                .where("low <> high").select("token", "node", "n", "matches", "met").distinct()
                .withColumns({"place": F.row_number().over(node.orderBy(F.desc("met"), "token")),
                              "known": F.count("*").over(node), "weight": F.sum("met").over(node)})
                .where("place > " + left_out.format(""))
                .withColumn("level", F.expr(f"if(n < {SHARE}, 1, (matches - 1) div (n div {SHARE}))")))
    # The levels of the token's documents among which one may have few enough tokens of its own.
    for level in range(1, LONGEST + 1):
        own = F.col("level") == level
        smallest, most_left = F.min(F.when(own, F.col("n"))).over(token), F.max(F.when(own, F.expr(rest.format("")))).over(token)
        prefixes = prefixes.withColumn(f"meets_{level}", F.when(
            (F.col("known") + F.greatest(most_left, F.expr(rest.format("")))) * (100 + percent) >= (F.col("n") + smallest) * percent, level))
    prefixes = prefixes.withColumn("meets", F.array_compact(F.array(*[f"meets_{x}" for x in range(1, LONGEST + 1)]))).where("size(meets) > 0")
    shared = scratch.store(
        prefixes.withColumns({"hub": F.max(F.struct("weight", "n", "node", "matches")).over(token), "other": F.min("node").over(token),
                              "another": F.max("node").over(token)})
        .where("other <> another").select("token", "node", "n", "matches", "level", "meets", "hub"), "shared")
    wanted = (rows.join(shared.select("node").distinct(), "node", "left_semi").groupBy("node")
              .agg(F.min(F.struct("doc_id", "text_key")).alias("one")).select("one.doc_id", "one.text_key"))
    sets = scratch.store(whole_sets(documents, wanted, size), "sets")

    alike, fits = f"100 * shared >= {percent} * (a_n + b_n - shared)", f"{percent} * greatest(a_n, b_n) <= 100 * least(a_n, b_n)"
    unseen = " + ".join(f"greatest({x.format('a_')}, {x.format('b_')})" for x in (rest, left_out))
    enough = f"{fits} AND (count + {unseen}) * {100 + percent} >= {percent} * (a_n + b_n)"  # of the prefix tokens
    columns = ["a", "b", "a_n", "b_n", "a_matches", "b_matches"]

    # Every node meets the hubs of its tokens. The one it shares most tokens with is its own hub.
    met = (shared.select(F.col("node").alias("a"), F.col("hub.node").alias("b"), F.col("n").alias("a_n"), F.col("hub.n").alias("b_n"),
                         F.col("matches").alias("a_matches"), F.col("hub.matches").alias("b_matches"), F.col("hub.weight").alias("weight"))
           .groupBy(*columns, "weight").count()
           .withColumn("own", F.row_number().over(Window.partitionBy("a").orderBy(F.desc("count"), F.desc("weight"), "b")) == 1))
    met = scratch.store(met.where(f"own OR a <> b AND {enough}").select("a", "b", "own"), "met")
    near = scratch.store(overlaps(met.select("a", "b"), sets).join(met, ["a", "b"]), "near")
    groups = connected_components(near.where(alike).select("a", "b"), scratch, "near_groups")
    roots = groups.select(F.col("node").alias("b"), F.col("root").alias("b_root"))

    # A node that is not linked to its hub is "apart": it meets the others of its hub only where both differ from the hub.
    nodes = scratch.store(
        near.where("own").join(groups.withColumnRenamed("node", "a"), "a", "left").join(roots, "b", "left")
        .select(F.col("a").alias("node"), F.col("b").alias("hub"), F.coalesce("root", "a").alias("root"),
                F.expr("coalesce(root, a) <> coalesce(b_root, b)").alias("apart")), "nodes")
    around = nodes.where("node <> hub").join(nodes.where("apart").select("hub").distinct(), "hub", "left_semi")
    here = Window.partitionBy("hub", "token")
    differing = scratch.store(
        differences(around.select(F.col("node").alias("a"), F.col("hub").alias("b"), "root", "apart"), sets, percent, counts)
        .withColumns({"met": F.count("*").over(here), "any_apart": F.max("apart").over(here)})
        .where("met > 1 AND any_apart").drop("met", "any_apart"), "differing")
    a, b = (differing.select("hub", "token", *[F.col(c).alias(f"{x}_{c}") for c in ("node", "n", "root", "apart", *PARITIES)]) for x in "ab")
    unlike = " + ".join(f"bit_count(a_{x} ^ b_{x})" for x in PARITIES)
    outside = (a.where("a_apart").join(b, ["hub", "token"])
               .where(f"a_root <> b_root AND (NOT b_apart OR a_node < b_node) AND {fits}"
                      f" AND ({unlike}) * {100 + percent} <= {100 - percent} * (a_n + b_n)"))

    # Nodes with different hubs meet at their prefix tokens. There, all hubs' nodes but those of the most common hub meet every other.
    placed = shared.drop("hub").join(nodes.select("node", "root", "hub"), "node")
    sizes = placed.groupBy("token", "hub").count().groupBy("token").agg(
        F.max(F.struct("count", "hub")).alias("largest"), F.count("*").alias("hubs")).where("hubs > 1")
    mixed = scratch.store(placed.join(sizes, "token").withColumn("main", F.expr("hub = largest.hub"))
                          .drop("largest", "hubs"), "mixed")
    a, b = (mixed.select("token", *[F.col(c).alias(f"{x}_{c}") for c in ("node", "n", "matches", "level", "meets", "root", "hub", "main")])
            for x in "ab")
    inside = (a.where("NOT a_main").withColumn("b_level", F.explode("a_meets")).join(b, ["token", "b_level"])
              .where("array_contains(b_meets, a_level) AND a_root <> b_root AND a_hub <> b_hub AND (b_main OR a_node < b_node)")
              .select(F.least("a_node", "b_node").alias("a"), F.greatest("a_node", "b_node").alias("b"),
                      *[F.expr(f"if(a_node < b_node, {x}_{c}, {y}_{c})").alias(f"{x}_{c}")
                        for c in ("n", "matches") for x, y in ("ab", "ba")])
              .groupBy(*columns).count().where(enough))
    pairs = scratch.store(inside.select("a", "b").unionByName(
        outside.select(F.least("a_node", "b_node").alias("a"), F.greatest("a_node", "b_node").alias("b"))).distinct(), "far_pairs")
    more = overlaps(pairs, sets).where(alike).select("a", "b")
    groups = connected_components(groups.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more), scratch, "all_groups")

    named = (rows.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("doc_id")).join(groups, "node", "left")
             .withColumn("root", F.coalesce("root", "node")))
    least = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    ids = scratch.store(named.join(least, "root").select("node", "component_id"), "ids")
    return (rows.join(ids, "node", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all ``documents``."""
    return similar_groups(read_table(spark, data_dir, "documents"))
