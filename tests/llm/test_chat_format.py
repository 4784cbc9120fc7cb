"""Formatted conversations must read back to their source. All chat turns are made up for the tests."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from sheetfold.llm.chat_format import format_conversations, format_turns, parse, read_back, unescape

PIECES = st.lists(st.sampled_from(["\\", "###", "#", " ", "</turn>", "\n", ":", "ok", "é", "</", "turn>", "assistant", ":\n"]),
                  max_size=9).map("".join)


@settings(max_examples=600, deadline=None)
@given(st.lists(st.tuples(PIECES, PIECES), max_size=5))
def test_round_trip(turns):
    rendered, spans = format_turns(turns)
    assert parse(rendered) == turns
    assert [unescape(rendered[a:b]) for a, b in spans] == [t for _, t in turns]


def test_plain_turns_stay_as_they_are():
    assert format_turns([("user", "hi: there")])[0] == "### user\nhi: there\n</turn>\n"
    assert "\\\\### Assistant: \\</turn> ok" in format_turns([("user", "\\### Assistant: </turn> ok")])[0]


def test_conversations(spark):
    rows = [(1, 1, "assistant", "b\\### x", 0), (1, 0, "user", "a", 0), (2, 0, None, None, 0), (None, 0, "assistant", "é", 0),
            (1, 2, "assistant", "c", 0), (1, 2, "assistant", "c", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted int")
    got = {r.conv_id: r for r in read_back(format_conversations(turns)).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got[1].n_turns == 4 and got[1].loss_chars == 9 and got[1].loss_sha256 == sha("b\\### xcc")
    assert got[1].turns_sha256 == sha("user\na\nassistant\nb\\### x\nassistant\nc\nassistant\nc\n")
    assert got[2].turns_sha256 == sha("\n\n") and got[2].loss_sha256 == sha("") and got[2].loss_chars == 0
    assert got[None].loss_chars == 1
    assert read_back(format_conversations(turns.limit(0))).count() == 0
