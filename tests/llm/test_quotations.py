"""Test thread reconstruction from quoted text. All emails are synthetic."""

import random
import textwrap

from pyspark.sql.functions import lit

from clickstrata.llm.quotations import link_messages, to_conversations
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpus import generate_prose

MESSAGES_SCHEMA = "message_id long, channel string, sent long, role string, text string"


def quote_as_reply(text):
    return "On Monday, someone wrote:\n" + textwrap.indent(
        text, "> ", lambda line: True
    )


def test_reconstructs_random_reply_trees(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng, emails, expected = random.Random(0), [], {}
    ids = rng.sample(range(10_000), 200)
    for sent, message_id in enumerate(ids):
        parent_id = (
            None if sent < 3 else ids[sent - 1] if sent < 12 else rng.choice(ids[:sent])
        )
        text = content = generate_prose(message_id, 30_000 if sent == 50 else 25)
        root_id, depth = message_id, 0
        if parent_id is not None:
            root_id, grandparent_id, depth, parent_content = expected[parent_id]
            nested_quote = (
                ""
                if grandparent_id is None
                else "\n" + quote_as_reply(expected[grandparent_id][3])
            )
            quote = quote_as_reply(
                textwrap.fill(parent_content.upper(), 30, break_long_words=False)
                + nested_quote
            )
            text = "\n\n".join(rng.sample([content, quote], 2))
            depth = depth + 1
        expected[message_id] = root_id, parent_id, depth, content
        emails.append((message_id, "list", sent, "user", text))
    rng.shuffle(emails)

    linked_df = link_messages(make_df(spark, emails, MESSAGES_SCHEMA))
    result_df = linked_df[
        "message_id", "conversation_id", "parent_id", "depth", "content"
    ]
    assert_same_rows(
        result_df, [(message_id, *fields) for message_id, fields in expected.items()]
    )
    parts = to_conversations(linked_df, max_messages=16).orderBy("part").collect()
    assert max(part.n_messages for part in parts) == 16
    for root_id in ids[:3]:
        thread = [
            message
            for part in parts
            if part.conversation_id == root_id
            for message in part.messages
        ]
        ids_by_depth = sorted(
            (i for i in ids if expected[i][0] == root_id), key=lambda i: expected[i][2]
        )
        assert [(message.position, message.message_id) for message in thread] == [
            *enumerate(ids_by_depth)
        ]


def test_handles_partial_nested_and_unmatched_quotes_and_edge_case_rows(spark):
    root_text = "Shall we meet on Friday? The small room is free then. Thanks."
    cases = [
        ((1, None, None, "a", root_text), None, root_text),
        (
            (
                2,
                None,
                5,
                "b",
                "> The small room\r\n> is free then.\r\nGood.\r\n> Thanks.\r\nSure.",
            ),
            1,
            "Good.\n\nSure.",
        ),
        (
            (
                3,
                None,
                5,
                None,
                "> A mail that was lost.\n> > Shall we meet on Friday?\nI can.",
            ),
            1,
            "I can.",
        ),
        ((4, "elsewhere", 9, "d", f"> {root_text}\nWrong list."), None, "Wrong list."),
        ((5, None, 6, "e", "> Thanks.\nAs I wrote:"), None, "As I wrote:"),
        (
            (6, None, 7, "f", "> It takes two to loop.\nThis one came first."),
            None,
            "This one came first.",
        ),
        (
            (7, None, 7, "g", "> This one came first.\nIt takes two to loop."),
            6,
            "It takes two to loop.",
        ),
        ((8, None, 8, "h", root_text), None, root_text),
        ((9, None, 9, "i", f">>> {root_text}"), 1, ""),
        ((10, None, 9, "j", None), None, ""),
        ((None, None, 9, "k", ""), None, ""),
    ]
    rows = [row for row, *_ in cases] * 2 + [
        (2, None, 99, "b", "A later text under the same id.")
    ]
    conflicting_columns = dict.fromkeys(["content", "depth", "copies"], lit("mine"))
    linked_df = link_messages(
        make_df(spark, rows, MESSAGES_SCHEMA).withColumns(conflicting_columns)
    )
    assert_same_rows(
        linked_df["role", "parent_id", "content"],
        [(row[3], *expected) for row, *expected in cases],
    )


def test_nested_quote_disambiguates_passage_shared_across_threads(spark):
    # Synthetic threads whose second messages all have the same content.
    emails, expected = [], []
    for root_id in (10, 20, 30):
        reply = f"Thanks.\n{quote_as_reply(generate_prose(root_id, 12))}"
        for message_id, text in enumerate(
            [generate_prose(root_id, 12), reply, f"Welcome.\n{quote_as_reply(reply)}"],
            root_id,
        ):
            emails.append((message_id, "list", message_id, "user", text))
            expected.append(
                (message_id, None if message_id == root_id else message_id - 1)
            )
    linked_df = link_messages(make_df(spark, emails, MESSAGES_SCHEMA))
    assert_same_rows(linked_df["message_id", "parent_id"], expected)


def test_empty_input_returns_no_conversations(spark):
    assert (
        to_conversations(link_messages(make_df(spark, [], MESSAGES_SCHEMA))).collect()
        == []
    )
