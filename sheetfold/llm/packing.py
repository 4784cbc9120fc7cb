"""Pack tokenized documents into as few training sequences of a fixed length as possible.

The plan is made from the histogram of lengths, which has one row per length however many
documents there are. Large lengths are put into groups of equal cardinality and rounded up
to the largest of their group (linear grouping); sequences are then filled with the best
combination of these few sizes, each used as often as its groups last. The actual lengths
take the places of the rounded ones, and short documents go, longest first, where they leave
the least room. At last every document looks up its place by its rank among those of its length.
"""

from __future__ import annotations

import bisect
import json
import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetfold.session import Scratch
from sheetfold.sources.tables import read_table

GROUPS = 160
# How the tokenizer splits texts before it merges bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoder(path: str):
    """A function from text to token ids for a byte-level BPE tokenizer file, the same as the tokenizers library gives."""
    import tiktoken

    with open(path, encoding="utf-8") as f:
        said = json.load(f)
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    shown = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    special = {t["content"]: t["id"] for t in said["added_tokens"]}
    ranks = {bytes(shown[c] for c in token): i for token, i in said["model"]["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding("byte_bpe", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> list[int]:
        try:
            return encoding.encode(text, allowed_special="all")
        except ValueError:  # a run of white space too long for the fast encoder
            from tokenizers import Tokenizer

            return Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids

    return encode


def cut_documents(documents: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """Pieces of at most ``capacity`` tokens with their number among equally long ones of a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, seen = load_encoder(tokenizer), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            owner, rows = [], []
            for i, text in enumerate(batch.column(1)):
                ids = np.array([*encode(text.as_py() or ""), 0], "<u4")
                ends = range(len(ids) - (len(ids) - 1) // capacity * capacity, len(ids) + 1, capacity)
                for piece, end in enumerate(ends):
                    part = ids[max(0, end - capacity) if piece else 0:end]
                    rows.append((piece, end - len(part), len(part), zlib.crc32(part.tobytes()), task, seen[len(part)]))
                    seen[len(part)] += 1
                    owner.append(i)
            columns = np.array(rows, np.int64).reshape(-1, 6).T
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner, pa.int64())), *map(pa.array, columns)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32", "task", "number"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece long, start long, length long, ids_crc32 long, task long, number long")


def best_combination(sizes: list[int], left: list[int], capacity: int) -> Counter:
    """Groups whose sizes fill a sequence best, with the largest one that is left among them."""
    first = next(i for i, n in enumerate(left) if n)
    room = capacity - sizes[first]
    last = np.full(room + 1, -1)  # the group that a total was first reached with
    last[0] = len(sizes)
    for i in range(first, len(sizes)):
        for _ in range(min(left[i] - (i == first), room // sizes[i])):
            new = np.flatnonzero((last[:room + 1 - sizes[i]] >= 0) & (last[sizes[i]:] < 0))
            if not len(new):
                break
            last[new + sizes[i]] = i
    total, chosen = int(np.flatnonzero(last >= 0)[-1]), Counter([first])
    while total:
        chosen[int(last[total])] += 1
        total -= sizes[last[total]]
    return chosen


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Kinds of sequences, as (lengths in order, how many); together they hold the histogram."""
    large = sorted((x for x in histogram if x > capacity // 8), reverse=True)
    share = max(1, -(-sum(histogram[x] for x in large) // GROUPS))
    groups: list[list[list[int]]] = []  # of [length, count]
    for length in large:
        if not groups or sum(c for _, c in groups[-1]) >= share:
            groups.append([])
        groups[-1].append([length, histogram[length]])
    sizes, left = [g[0][0] for g in groups], [sum(c for _, c in g) for g in groups]
    kinds: Counter = Counter()
    while any(left):
        chosen = best_combination(sizes, left, capacity)
        times = min(left[i] // n for i, n in chosen.items())
        if not times:  # a total may have been reached with more of a group than there are
            chosen = Counter([next(i for i, n in enumerate(left) if n)])
            times = 1
        for i, n in chosen.items():
            left[i] -= n * times
        places = list(chosen.elements())
        while times:  # actual lengths in place of rounded ones, in runs of equal lengths
            taken, run = [], times
            for i in places:
                groups[i][0][1] -= 1  # holds one item of the run for this place
                taken.append(groups[i][0])
                if not groups[i][0][1]:
                    groups[i].pop(0)
            used = Counter(id(x) for x in taken)
            run = min(run, *(1 + x[1] // used[id(x)] for x in taken))
            for x in taken:
                x[1] -= run - 1
            for i in set(places):
                while groups[i] and not groups[i][0][1]:
                    groups[i].pop(0)
            kinds[tuple(x[0] for x in taken)] += run
            times -= run
    by_room: dict[int, Counter] = {}
    for kind, n in kinds.items():
        by_room.setdefault(capacity - sum(kind), Counter())[kind] += n
    rooms = sorted(by_room)
    for length in sorted((x for x in histogram if x <= capacity // 8), reverse=True):
        count = histogram[length]
        while count:
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):  # open as many sequences as this length fills
                fit = min(count, capacity // length)
                room, kind, n = capacity, (), count // fit
            else:
                room = rooms[at]
                kind, n = by_room[room].popitem()
                fit = min(count, room // length)
                if n * fit > count:
                    by_room[room][kind] = n - count // fit
                    n = count // fit
                if not by_room[room]:
                    del by_room[room]
                    rooms.pop(at)
            count -= n * fit
            rest = room - fit * length
            if rest not in by_room:
                by_room[rest] = Counter()
                bisect.insort(rooms, rest)
            by_room[rest][kind + (length,) * fit] += n
    return [x for kinds in by_room.values() for x in kinds.items()]


def pack_documents(documents: DataFrame, tokenizer: str | None = None, capacity: int = 2048) -> DataFrame:
    """Where each piece of each document lies in the packed sequences.

    Needs ``doc_id, text``. A document is its token ids and a closing id 0; a null text has only that.
    Longer ones than ``capacity`` are cut into full pieces, after a first one that may be
    shorter. Repeated rows are packed each. ``tokenizer`` is a byte-level BPE file that all
    executors can read, by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = Scratch(documents.sparkSession, "packing").store(cut_documents(documents, tokenizer, capacity), "pieces")
    counts = pieces.groupBy("length", "task").count()
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}  # one row per length
    slots: dict[int, list[tuple[int, int, int]]] = {}  # length: (first rank, first sequence, offset)
    placed, sequence = Counter(), 0
    for kind, n in plan_sequences(histogram, capacity):
        offset = 0
        for length in kind:
            slots.setdefault(length, []).append((placed[length], sequence, offset))
            placed[length] += n
            offset += length
        sequence += n
    tables = {length: np.array(rows, np.int64).T for length, rows in slots.items()}
    before = F.sum("count").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("length", "task", F.coalesce(before, F.lit(0)).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            sequences, offsets = np.empty(len(ranks), np.int64), np.empty(len(ranks), np.int64)
            order = np.argsort(lengths, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(order) else []:
                first, sequence, offset = tables[int(lengths[rows[0]])]
                at = np.searchsorted(first, ranks[rows], "right") - 1
                sequences[rows], offsets[rows] = sequence[at] + ranks[rows] - first[at], offset[at]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequences), pa.array(offsets)],
                                             [*batch.schema.names[:5], "sequence_id", "offset"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return (pieces.join(starts, ["length", "task"])
            .select("doc_id", "piece", "start", "length", "ids_crc32", F.expr("before + number").alias("rank"))
            .mapInArrow(run, f"doc_id {kind}, piece long, start long, length long, ids_crc32 long, sequence_id long, offset long"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))
