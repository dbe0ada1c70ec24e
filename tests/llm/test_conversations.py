"""Test quotation linking against hand-computed results. All messages are synthetic."""

import pytest

from curbflow.llm.conversations import format_conversations, link_quotations
from curbflow.llm.quote_parsing import parse_quote_levels
from tests.llm.corpus import prose
from tests.support import collect_tuples

SCHEMA = "message_id string, sent int, role string, text string"
QUESTION = "My kettle has stopped working. Does anyone know how to mend it?"
THREAD = [
    ("ask", 1, "user", QUESTION),
    ("fuse", 2, "assistant", f"On Monday, Kim wrote:\n> {QUESTION}\n\nCheck the fuse."),
    (
        "thanks",
        4,
        "user",
        f"That was it!\n\n> Kim wrote:\n>> {QUESTION}\n>\n> check the FUSE",
    ),
    ("trimmed", 3, None, "> Does anyone know\n> how to mend it?\nBuy a new one."),
    (
        "orphan",
        5,
        "user",
        "> > Check the fuse.\n> A message that was lost.\nWhich fuse?",
    ),
    ("unknown", 6, "user", "> Nobody wrote this.\nIndeed."),
    ("too early", 0, "user", "> Check the fuse.\nHow did I know?"),
]


@pytest.fixture(scope="module")
def linked(spark):
    edge_cases = [THREAD[1], ("empty", None, None, None), (None, 9, "user", "No id.")]
    messages = spark.createDataFrame(THREAD + edge_cases, SCHEMA)
    return link_quotations(
        messages.selectExpr("*", "1 AS turn", "2 AS scope", "3 AS body")
    ).cache()


def test_quote_levels_ignore_code_blocks():
    text = "a > b\n>> two\n > > also two\n```\n>>> code\n```\nKim wrote:\n\n> one"
    levels = [level for level, _ in parse_quote_levels(text)]
    assert levels == [0, 2, 2, 0, 0, 0, 0, 1] and "Kim" not in str(
        parse_quote_levels(text)
    )


def test_quotes_are_linked_to_source_messages_and_stripped(linked):
    assert set(collect_tuples(linked.drop("sent", "role"))) == {
        ("ask", None, None, "ask", "ask", 0, QUESTION),
        ("fuse", "ask", 1, "ask", "ask", 1, "Check the fuse."),
        ("thanks", "fuse", 1, "ask", "ask", 2, "That was it!"),
        ("trimmed", "ask", 1, "ask", "trimmed", 1, "Buy a new one."),
        ("orphan", "fuse", 2, "ask", "orphan", 2, "Which fuse?"),
        ("unknown", None, None, "unknown", "unknown", 0, "Indeed."),
        ("too early", None, None, "too early", "too early", 0, "How did I know?"),
        ("empty", None, None, "empty", "empty", 0, ""),
    }


def test_conversations_are_formatted_in_reply_order_and_split_by_turn_limit(linked):
    parts = format_conversations(
        linked.filter("thread_id = 'ask'"), "%s: %s|", part_turns=2
    )
    assert sorted(
        collect_tuples(
            parts.select("conversation_id", "first_turn", "replies_to", "text")
        )
    ) == [
        ("ask", 0, None, f"user: {QUESTION}|assistant: Check the fuse.|"),
        ("ask", 2, "fuse", "user: That was it!|"),
        ("orphan", 2, "fuse", "user: Which fuse?|"),
        ("trimmed", 1, "ask", "unknown: Buy a new one.|"),
    ]


def test_common_quote_links_to_latest_source_in_same_forum(spark):
    rows = [
        (n, n, "user", "> Hello there\nHi" if n % 4 > 1 else "Hello there", n % 2)
        for n in range(800)
    ]
    long_text = prose(50_000, 0)
    rows += [
        (1000, 0, "user", long_text, None),
        (1001, 0, "user", f"> {long_text}\nstep 1", None),
    ]
    rows += [
        (1000 + n, 0, "user", f"> step {n - 1}\nstep {n}", None) for n in range(2, 20)
    ]
    messages = spark.createDataFrame(
        rows, f"{SCHEMA.replace('id string', 'id long')}, forum int"
    )
    actual = link_quotations(messages, ["forum"]).filter("turn > 0").sort("message_id")
    expected = [(n, n - 2, n - 2, 1) for n in range(800) if n % 4 > 1]
    expected += [(1000 + n, 999 + n, 1000, n) for n in range(1, 20)]
    assert (
        collect_tuples(actual.select("message_id", "parent_id", "thread_id", "turn"))
        == expected
    )


def test_empty_input_returns_no_conversations(spark):
    assert (
        collect_tuples(
            format_conversations(link_quotations(spark.createDataFrame([], SCHEMA)))
        )
        == []
    )
