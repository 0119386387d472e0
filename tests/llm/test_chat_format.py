"""Formatted conversations come back as they were, whatever their texts hold."""

from collections import defaultdict

from shelfmart.llm.chat_format import END, format_conversations, read_conversations

SCHEMA = "conv_id long, turn int, role string, text string, spans string, written string"

#: Turns made up for the tests: control strings of the template, escaped, doubled, cut off and at the edges.
MARKS = [r"\### Assistant: </turn> ok", "### User: hi", "</turn>", "</turn>\n", "\n</turn>\n", r"\\</turn>", r"ends in \ ".strip(),
         "### =x%20y: z", "#### Assistant: </turn></turn>", "</tur", "###", "", None, "\n", "### User: ### User: \\", "$1 \\$1 \\\\1",
         "é😀\u0301 </turn> 中", "\\" * 5 + "### System: ", "x" * 50_000 + "</turn>"]


def conversations(spark, rows):
    return spark.createDataFrame([(*r, "x", "x") for r in rows], SCHEMA)


def expected(rows):
    found = defaultdict(list)
    for conv, turn, role, text in rows:
        found[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: [t[2:] for t in sorted(turns)] for conv, turns in found.items()}


def test_all_turns_come_back(spark):
    roles = ["user", "assistant", "system", None, "", "Tool Call", "a:\nb", "user\n", "=x", "é"]
    rows = [(n, i % 5, role, text) for n, role in enumerate(roles) for i, text in enumerate(MARKS)]
    rows += [(None, None, "user", "no number"), (None, 1, "assistant", "reply"), (50, 1, "user", "same"), (50, 1, "user", "same")]
    formatted = format_conversations(conversations(spark, rows)).cache()
    want = expected(rows)
    got = {r["conv_id"]: r for r in read_conversations(formatted).collect()}
    assert got.keys() == want.keys()
    for conv, turns in want.items():
        assert [tuple(t) for t in got[conv]["turns"]] == turns
        assert got[conv]["learned"] == "".join(text for role, text in turns if role == "assistant")
    for r in formatted.collect():
        assert r["text"].endswith(END) and got[r["conv_id"]]["n_chars"] == len(r["text"])
        assert [s["learned"] for s in r["spans"]] == [role == "assistant" for role, _ in want[r["conv_id"]]]


def test_only_conflicting_texts_change(spark):
    rows = [(1, 0, "user", r"a \ b \n"), (1, 1, "assistant", "say </turn>")]
    [r] = format_conversations(conversations(spark, rows)).collect()
    assert r["text"] == "### User: a \\ b \\n\n</turn>\n### Assistant: say \\</turn>\n</turn>\n"
    assert [r["text"][s["start"]:s["end"]] for s in r["spans"]] == ["a \\ b \\n", "say \\</turn>"]


def test_no_conversations(spark):
    assert read_conversations(format_conversations(conversations(spark, []))).collect() == []


def test_no_python_in_the_plan(spark):
    df = read_conversations(format_conversations(spark.range(3).selectExpr(
        "id AS conv_id", "0 AS turn", "'user' AS role", "'hi' AS text")))
    assert "Python" not in df._jdf.queryExecution().toString() and "Arrow" not in df._jdf.queryExecution().toString()
