import random

from coldshelf.llm.chat import format_chats, link_replies
from tests.llm.corpus import uses_python_udf, with_conflicting_columns


def messages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )


def test_links_replies_by_quote_and_strips_quoted_lines(spark):
    # These chat turns are synthetic test data.
    nested_quote = "> A wrote:\r\n> > Shall we meet\r\n>> on Friday, or rather next week?\r\n> Next week suits me.\r\nGood."
    rows = [
        (1, 0, "a", "Shall we meet on Friday,\nor rather next week?"),
        (1, 1, "b", "Who brings the maps?\nMine are torn."),
        (1, 2, "c", "Next week suits me."),
        (1, 5, "d", "On Monday, B wrote:\n\n> who brings the MAPS\n\nI do."),
        (1, 6, "a", nested_quote),
        (1, 7, "b", "> A line from elsewhere\nNice: 2 > 1.\n\nBye."),
        (2, 0, "a", "Hello."),
        (2, 1, None, None),
        (2, None, "c", "> Who brings the maps?\n" + "long " * 100_000),
        (None, 0, "a", ""),
    ]
    linked_df = link_replies(messages(spark, rows + rows[:2]))
    assert not uses_python_udf(linked_df)
    assert [
        tuple(row)
        for row in linked_df.drop("role").orderBy("conv_id", "position").collect()
    ] == [
        (None, 0, 0, 0, None, None, ""),
        (1, 0, 0, 0, None, None, rows[0][3]),
        (1, 1, 1, 1, 0, "turn", rows[1][3]),
        (1, 2, 2, 5, 1, "quote", "I do."),
        (1, 3, 1, 2, 0, "nested_quote", "Next week suits me."),
        (1, 4, 2, 6, 2, "quote", "Good."),
        (1, 5, 3, 7, 6, "turn", "Nice: 2 > 1.\n\nBye."),
        (2, 0, 0, 0, None, None, "Hello."),
        (2, 1, 1, 1, 0, "turn", ""),
        (2, 2, 2, None, 1, "turn", "long " * 100_000),
    ]


def test_preserves_fenced_code_and_order_of_repeated_messages(spark):
    # These chat turns are synthetic test data.
    texts = [
        "Try:\n```python\n>>> 1+1\n2\n```\nand ```this```",
        "Yes.",
        "Sure?",
        "Yes.",
        "```\n> unclosed",
    ]
    quotes = ["", *("> " + text.replace("\n", "\n> ") + "\n" for text in texts)]
    rows = [(1, turn, "a", quotes[turn] + text) for turn, text in enumerate(texts)]
    rows[0] = 1, 0, "a", f"{texts[0]}\n> from elsewhere"
    actual = (
        link_replies(messages(spark, rows))
        .orderBy("position")
        .select("reply_to", "link", "text")
        .collect()
    )
    assert actual == [
        (None, None, texts[0]),
        *((turn, "quote", text) for turn, text in enumerate(texts[1:])),
    ]


def test_large_thread_is_ordered_depth_first_and_split_into_parts(spark):
    rng = random.Random(13)
    parents = {
        turn: rng.choice([0, turn - 1, turn - 1, rng.randrange(turn)])
        for turn in range(1, 120)
    }

    def walk(turn):
        return [
            turn,
            *(
                node
                for child, parent in parents.items()
                if parent == turn
                for node in walk(child)
            ),
        ]

    # These chat turns are synthetic test data.
    rows = [
        (1, 0, "user", "m0"),
        *(
            (1, turn, "user", f"> m{parent}\nm{turn}")
            for turn, parent in parents.items()
        ),
    ]
    rows += [(2, 0, None, "tie"), (2, 0, "user", "tie")]
    *parts, tied_chat = sorted(
        format_chats(
            link_replies(messages(spark, rows)), "%s: %s\n", part_messages=50
        ).collect()
    )
    assert [row.n_messages for row in parts] == [50, 50, 20]
    assert "".join(row.text for row in parts) == "".join(
        f"user: m{turn}\n" for turn in walk(0)
    )
    assert sorted(tied_chat.text.splitlines()) == ["unknown: tie", "user: tie"]


def test_links_to_most_quoted_message_and_matches_punctuation_only_quotes(spark):
    # These chat turns are synthetic test data.
    texts = [
        "a rather long first line",
        "short\nones",
        "?!",
        "> a rather long first line\n>\n> short\n> ones\nok",
    ]
    rows = [
        (1, turn, "user", text)
        for turn, text in enumerate([*texts, "> ?!\nquite", "> ...\nhm"])
    ]
    actual = (
        link_replies(messages(spark, rows + rows[1:2] * 50)).orderBy("turn").collect()
    )
    assert [(row.reply_to, row.link) for row in actual[3:]] == [
        (0, "quote"),
        (2, "quote"),
        (4, "turn"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert format_chats(link_replies(messages(spark, []))).collect() == []
