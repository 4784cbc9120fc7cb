"""Find every byte that lies in a long string which also starts somewhere else, with sorted suffixes.

Only suffixes at anchors are sorted: the positions whose 64-byte gram has the least hash of all
in some 200-byte string. Equal strings have the same anchor, so a repeated string shows up as two
anchors with equal text around them. Anchors whose gram is unique are dropped; those whose whole
surroundings are repeated are settled at once, and one of them stands for all.

The suffixes that are left are sorted in runs by each task and sent on front-coded, that is
without what each one shares with the one before. A loser tree merges the runs of a partition. It
knows how much each candidate shares with the last suffix it gave out, and never compares that
part again; so it yields, besides the order, the common prefix of all neighbours. Strings that begin up
to 136 bytes before an anchor are equal if the suffixes and the texts to their left agree for long enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetfold.llm.textbatch import mix, range_hashes, slices, utf8
from sheetfold.session import Scratch
from sheetfold.sources.tables import read_table

LENGTH, GRAM = 200, 64
BEFORE = LENGTH - GRAM  # the farthest that a string begins before its anchor
RUN_ROWS = 1 << 15
PARTS = 512

_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)


def slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """pick (np.minimum or np.maximum) over each run of ``width`` values."""
    done, best = 1, values
    while done < width:
        step = min(done, width - done)
        best, done = pick(best[:len(best) - step], best[step:]), done + step
    return best


def find_anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Position of each anchor, its text, the hash of its gram and that of its surroundings."""
    if len(data) < LENGTH:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),) * 2
    values, at = _VALUES[data], np.arange(len(data) - GRAM + 1)
    hashes = range_hashes(values, at, at + GRAM) | np.uint64(1)
    ends = np.repeat(offsets[1:], np.diff(offsets))
    least = slide(hashes, BEFORE + 1, np.minimum)
    least = np.where(np.arange(len(least)) + LENGTH <= ends[:len(least)], least, np.uint64(0))
    around = np.concatenate([np.zeros(BEFORE, np.uint64), least, np.zeros(BEFORE, np.uint64)])
    anchors = np.flatnonzero(slide(around, BEFORE + 1, np.maximum) == hashes)
    owner = np.searchsorted(offsets, anchors, "right") - 1
    start, end = np.maximum(offsets[owner], anchors - BEFORE), np.minimum(offsets[owner + 1], anchors + LENGTH)
    cut = (anchors - start) * 1000 + end - anchors
    return anchors, owner, hashes[anchors], mix(range_hashes(values, start, end) + cut.astype(np.uint64))


def common(a: bytes, b: bytes, start: int) -> int:
    """Length of the common prefix of two texts that agree up to ``start``."""
    end, step = min(len(a), len(b)), 16
    while start < end and a[start:start + step] == b[start:start + step]:
        start += step
    while start < end and a[start] == b[start]:
        start += 1
    return min(start, end)


class LoserTree:
    """Merges sorted runs of (shared, rest, ...) into (suffix, shared with the one before, rest of the row)."""

    def __init__(self, runs: list[Iterator[tuple]]) -> None:
        self.runs, self.size = runs, 1 << max(0, len(runs) - 1).bit_length()
        self.heads: list = [None] * self.size  # suffix and row; None behind the end of a run
        self.shared = [-1] * self.size  # with the last suffix given out
        for i in range(len(runs)):
            self.advance(i)
        self.nodes = [0] * self.size
        winners = [0] * self.size + list(range(self.size))
        for node in range(self.size - 1, 0, -1):
            winners[node], self.nodes[node] = self.play(winners[2 * node], winners[2 * node + 1])
        self.winner = winners[1] if self.size > 1 else 0

    def advance(self, run: int) -> None:
        row, last = next(self.runs[run], None), self.heads[run]
        self.heads[run] = row and ((last[0][:row[0]] if last else b"") + row[1], row)
        self.shared[run] = row[0] if row else -1

    def play(self, a: int, b: int) -> tuple[int, int]:
        """Winner and loser. More in common with the last suffix means smaller; only a tie needs a look, behind what both share."""
        if self.shared[a] != self.shared[b]:
            return (a, b) if self.shared[a] > self.shared[b] else (b, a)
        if self.shared[a] < 0:
            return a, b
        one, two = self.heads[a][0], self.heads[b][0]
        known = common(one, two, self.shared[a])
        if known == len(one) or known < len(two) and one[known] < two[known]:
            self.shared[b] = known
            return a, b
        self.shared[a] = known
        return b, a

    def __iter__(self) -> Iterator[tuple[bytes, int, tuple]]:
        while (head := self.heads[self.winner]) is not None:
            yield head[0], self.shared[self.winner], head[1]
            self.advance(run := self.winner)
            node = (run + self.size) // 2
            while node:
                run, self.nodes[node] = self.play(run, self.nodes[node])
                node //= 2
            self.winner = run


def front_code(rows: list[tuple[bytes, bytes, int, int]]) -> bytes:
    """A sorted run of (suffix, text to its left, document, position) as bytes."""
    rows.sort()
    shared = [0] + [common(a[0], b[0], 0) for a, b in zip(rows, rows[1:])]
    rests = [r[0][s:] for r, s in zip(rows, shared)]
    numbers = np.array([(s, len(x), len(r[1]), r[2], r[3]) for s, x, r in zip(shared, rests, rows)], np.int64)
    return len(rows).to_bytes(8, "little") + numbers.tobytes() + b"".join(rests) + b"".join(r[1] for r in rows)


def read_run(run: bytes) -> Iterator[tuple[int, bytes, bytes, int, int]]:
    n = int.from_bytes(run[:8], "little")
    numbers = np.frombuffer(run, np.int64, 5 * n, 8).reshape(n, 5)
    at, left = 8 + 40 * n, 8 + 40 * n + int(numbers[:, 1].sum())
    for shared, size, before, doc, position in numbers.tolist():
        yield shared, run[at:at + size], run[left:left + before], doc, position
        at, left = at + size, left + before


def repeated_around(rows: list[tuple[int, int, bytes, int, int]]) -> list[tuple[int, int, int]]:
    """(document, start, end) of repeated text around each of the sorted (shared, suffix length, left text, document, position)."""
    shared, sizes = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    room = np.array([len(r[2]) for r in rows])
    left = np.frombuffer(b"".join(r[2].rjust(BEFORE, b"\0") for r in rows), np.uint8).reshape(len(rows), BEFORE)
    hashes, nearest, farthest = np.zeros(len(rows), np.uint64), np.full(len(rows), -1), np.full(len(rows), -1)
    for back in range(BEFORE + 1):
        if back:
            hashes = mix(hashes + _VALUES[left[:, BEFORE - back]])
        able = np.flatnonzero((room >= back) & (sizes >= LENGTH - back))
        if len(able) > 1:
            block = np.cumsum(shared < LENGTH - back)[able].astype(np.uint64)
            keys = mix(hashes[able] ^ mix(block))
            order = np.argsort(keys)
            same = keys[order[1:]] == keys[order[:-1]]
            twice = np.zeros(len(able), bool)
            twice[order[1:][same]] = twice[order[:-1][same]] = True
            found = able[twice]
            farthest[found] = back
            nearest[found[nearest[found] < 0]] = back
    return [(rows[i][3], rows[i][4] - int(farthest[i]), rows[i][4] - int(nearest[i]) + LENGTH) for i in np.flatnonzero(nearest >= 0).tolist()]


def repeated_spans(documents: DataFrame, scratch: Scratch) -> DataFrame:
    """Rows (doc, start, end) that cover all repeated text; doc is xxhash64(doc_id, text). With end -1, start is
    an anchor whose surroundings are repeated as far as any string with it reaches."""
    doc = F.xxhash64("doc_id", "text").alias("doc")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, offsets in slices(batch.column(1)):
                at, owner, grams, around = find_anchors(data, offsets)
                yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(around.view(np.int64)), batch.column(0).take(pa.array(row + owner)),
                                                  pa.array((at - offsets[owner]).astype(np.int32))], ["gram", "around", "doc", "at"])

    gram, alike = Window.partitionBy("gram"), Window.partitionBy("gram", "around")
    met = scratch.store(
        documents.select(doc, "text").mapInArrow(anchors, "gram long, around long, doc long, at int")
        .withColumns({"low": F.min("around").over(gram), "high": F.max("around").over(gram), "times": F.count("*").over(alike),
                      "one": F.min(F.struct("doc", "at")).over(alike)})
        .where("low <> high OR times > 1")
        .select("doc", "at", "gram", F.expr("times > 1").alias("settled"), F.expr("low <> high AND one = struct(doc, at)").alias("sorted")), "met")
    wanted = met.where("sorted").groupBy("doc").agg(F.collect_set(F.struct("at", "gram")).alias("wanted"))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}
        count = 0

        def flush() -> pa.RecordBatch:
            coded = [front_code(rows) for rows in waiting.values()]
            return pa.RecordBatch.from_arrays([pa.array(list(waiting), pa.int32()), pa.array(coded, pa.binary())], ["part", "run"])

        for batch in batches:
            for i, number in enumerate(batch.column(0).to_pylist()):
                text = batch.column(1)[i].as_py().encode()
                for entry in batch.column(2)[i].as_py():
                    at = entry["at"]
                    waiting.setdefault(entry["gram"] % PARTS, []).append((text[at:at + LENGTH], text[max(0, at - BEFORE):at], number, at))
                    count += 1
                if count >= RUN_ROWS:
                    yield flush()
                    waiting.clear()
                    count = 0
        yield flush()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        received = [r.as_py() for batch in batches for r in batch.column(1)]
        rows: list = []

        def settle() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int32(), pa.int32()))], ["doc", "start", "end"])

        for suffix, shared, row in LoserTree([read_run(r) for r in received]):
            if shared < GRAM and len(rows) < 2:
                rows.clear()  # the gram of the last suffix has no other here
            elif shared < GRAM and len(rows) >= RUN_ROWS:
                if found := repeated_around(rows):
                    yield settle()
                rows.clear()
            rows.append((shared, len(suffix), *row[2:]))
        if rows and (found := repeated_around(rows)):
            yield settle()

    texts = documents.select(doc, "text").join(wanted, "doc").select("doc", "text", "wanted")
    sorted_spans = (texts.mapInArrow(runs, "part int, run binary").repartition("part").mapInArrow(merge, "doc long, start int, end int"))
    return met.where("settled").select("doc", F.col("at").alias("start"), F.lit(-1).alias("end")).unionByName(sorted_spans)


def without_repeated_text(documents: DataFrame) -> DataFrame:
    """Each document's UTF-8 bytes without those in any LENGTH-byte string that also starts elsewhere.

    Needs ``doc_id, text``; returns doc_id, n_bytes, n_removed, n_spans (removed runs) and kept (binary). Strings
    never cross documents, may overlap themselves, and are judged on the input. Null texts are
    empty. Repeated rows are repeated text. ``kept`` may end within a character.
    """
    scratch = Scratch(documents.sparkSession, "repeated_text")
    spans = scratch.store(repeated_spans(documents, scratch).groupBy("doc").agg(F.collect_set(F.struct("start", "end")).alias("spans")), "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            rows = []
            for i, (start, end) in enumerate(zip(offsets.tolist(), offsets[1:].tolist())):
                text, edges = data[start:end], np.zeros(end - start + 1, np.int64)
                if batch.column(2)[i].is_valid:
                    found = batch.column(2)[i].values
                    a, b = found.field(0).to_numpy().astype(np.int64), found.field(1).to_numpy().astype(np.int64)
                    a, b = np.where(b < 0, np.maximum(0, a - BEFORE), a), np.where(b < 0, np.minimum(len(text), a + LENGTH), b)
                    np.add.at(edges, a, 1)
                    np.add.at(edges, b, -1)
                gone = np.cumsum(edges)[:-1] > 0
                rows.append((len(text), int(gone.sum()), int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()), text[~gone].tobytes()))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, pa.int64()) for c in columns[:3]], pa.array(columns[3], pa.binary())],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return (documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc")).join(spans, "doc", "left").select("doc_id", "text", "spans")
            .mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"))


def repeated_document_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all ``documents`` without strings of 200 bytes that occur more than once."""
    kept = without_repeated_text(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
