r"""Render conversations as training texts that read back to exactly the same turns.

The grammar of a rendered conversation::

    conversation = turn*
    turn         = "### " role "\n" text "\n</turn>\n"

A marker (``###`` or ``</turn>``) inside a text is told from the template's own by one more
backslash in front of it; a role has its backslashes and line breaks written as ``\\`` and
``\n``. Texts start without escapes, are read back, and get them where they come back changed,
until the recovered turns equal the source.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]  # role, text

MARKER = r"(?:#{3,}|</turn>)"
ESCAPABLE = re.compile(rf"(\\*{MARKER})")
ESCAPED = re.compile(rf"\\(\\*{MARKER})")
OPEN, CLOSE = re.compile(r"(?<![\\#])#{3}"), re.compile(r"(?<!\\)</turn>")


def render(turns: list[Turn], escaped: set[int]) -> tuple[str, list[tuple[int, int]]]:
    """The text of all turns, and where each turn's text lies in it; ``escaped`` turns get backslashes."""
    parts, spans, at = [], [], 0
    for i, (role, text) in enumerate(turns):
        if i in escaped:
            text = ESCAPABLE.sub(r"\\\1", text)
        head = "### " + role.replace("\\", r"\\").replace("\n", r"\n") + "\n"
        parts += [head, text, "\n</turn>\n"]
        spans.append((at + len(head), at + len(head) + len(text)))
        at = spans[-1][1] + len(parts[-1])
    return "".join(parts), spans


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def parse(rendered: str) -> list[Turn]:
    """The turns of a rendered conversation; raises ValueError where it breaks the grammar."""
    turns, at = [], 0
    while at < len(rendered):
        start = rendered.find("\n", at) + 1
        close = CLOSE.search(rendered, start) if start else None
        if not close or not rendered.startswith("### ", at) or OPEN.search(rendered, start, close.start()):
            raise ValueError(f"no whole turn at character {at}")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], rendered[at + 4:start - 1])
        turns.append((role, unescape(rendered[start:close.start() - 1])))
        at = close.end() + 1
    return turns


def format_turns(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """Rendered text and text spans of a conversation, proven to read back unchanged."""
    alone = set()
    for i, turn in enumerate(turns):  # a turn that reads back alone also does between others
        try:
            same = parse(render([turn], set())[0]) == [turn]
        except ValueError:
            same = False
        if not same:
            alone.add(i)
    rendered, spans = render(turns, alone)
    if parse(rendered) != turns:
        raise ValueError("a conversation doesn't survive its round trip")
    return rendered, spans


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One training text per conversation, with the spans that count towards the loss.

    Needs ``conv_id, turn, role, text``. Turns are put in the order of ``turn`` (null first),
    ties in that of role and text; null roles and texts are empty; repeated rows are repeated
    turns; rows without a conv_id form one conversation. A conversation becomes one row, so it
    must fit into a task's memory. ``loss_spans`` holds [start, end) in code points.
    """
    grouped = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for conv_id, conversation in zip(frame["conv_id"], frame["turns"]):
                pairs = [(t["role"], t["text"]) for t in conversation]
                rendered, spans = format_turns(pairs)
                rows.append((conv_id, rendered, [list(s) for s, (role, _) in zip(spans, pairs) if role == trained_role]))
            yield pd.DataFrame(rows, columns=["conv_id", "formatted", "loss_spans"]).astype({"conv_id": frame["conv_id"].dtype})

    kind = turns.schema["conv_id"].dataType.simpleString()
    return grouped.mapInPandas(run, f"conv_id {kind}, formatted string, loss_spans array<array<long>>")


def read_back(formatted: DataFrame) -> DataFrame:
    """Digest of each formatted conversation, taken only from its text and loss spans."""

    def digest(rendered: str, spans: list) -> tuple:
        turns, loss = parse(rendered), "".join(unescape(rendered[a:b]) for a, b in spans)
        said = "".join(f"{role}\n{text}\n" for role, text in turns)
        return (len(turns), hashlib.sha256(said.encode()).hexdigest(), len(loss),
                hashlib.sha256(loss.encode()).hexdigest(), len(rendered))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [digest(*x) for x in zip(frame["formatted"], frame["loss_spans"])]
            names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pd.concat([frame[["conv_id"]], pd.DataFrame(rows, columns=names, index=frame.index)], axis=1)

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInPandas(run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long")
