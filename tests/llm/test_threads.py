"""Tests for linking replies by quoted text. All chat turns are synthetic."""

import random
import textwrap

from scoregap.llm.quotes import parse_message
from scoregap.llm.threads import format_dialogues, link_replies
from tests.comparing import collect_rows, collect_sorted_rows
from tests.llm.corpora import generate_prose, table, add_conflicting_columns

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"


def test_nested_quotes_are_parsed_and_match_original_hashes():
    body, _, quotes = parse_message(
        "Bo wrote:\n> Al wrote:\n> > Is it\n>> READY?\n>\n> Not yet.\nThen 2 > 1 wait.\n"
    )
    assert body == "Then 2 > 1 wait."
    levels_by_hash = {passage_hash: level for passage_hash, level, _ in quotes}
    assert [
        levels_by_hash[parse_message(text)[1][0]]
        for text in ("Is it ready?", "Not  yet.")
    ] == [2, 1]
    assert (
        parse_message("She said:\nno quote follows")[0] == "She said:\nno quote follows"
    )


def test_outermost_longest_quote_determines_parent(spark):
    texts = [
        "Shall we meet? I can do Monday.",
        "Fine. Who brings the projector?",
        "> I can do Monday.\nMe too.",
        "> > Shall we meet? I can do Monday.\n> Me too.\nGood.",
        "> Me too.\nNoted.\n\n> Who brings the projector?\nI do.",
        "> Words that nobody wrote.\n> See you all then.\nPardon?",
        "See you all then.",
    ]
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts)] + [
        (2, 9, "user", "> Me too.\nWrong room.")
    ]
    links = collect_sorted_rows(
        link_replies(table(spark, rows, MESSAGES_SCHEMA)),
        "turn",
        "parent_turn",
        "by_quote",
    )
    assert [parent for _, parent, _ in links] == [None, 0, 0, 2, 1, 4, 5, None]
    assert [turn for turn, _, by_quote in links if by_quote] == [2, 3, 4]


def test_reconstructs_reply_tree_across_blocks_and_parts(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = random.Random(1)
    bodies = [generate_prose(rng, 3) for _ in range(300)]
    parents = [
        None,
        *(
            turn - 1 if rng.random() < 0.95 else rng.randrange(turn)
            for turn in range(1, 300)
        ),
    ]
    quotes = [
        "",
        *(
            textwrap.indent(textwrap.fill(bodies[parent], 30), "> ") + "\n"
            for parent in parents[1:]
        ),
    ]
    rows = [
        (7, turn, "user", quote + body)
        for turn, (quote, body) in enumerate(zip(quotes, bodies))
    ]
    input_df = add_conflicting_columns(
        table(spark, rng.sample(rows, 300), MESSAGES_SCHEMA), "number", "body", "part"
    )
    actual = []
    for dialogue in format_dialogues(
        input_df, part_messages=10, block_rows=8
    ).collect():
        assert dialogue.n_messages == len(dialogue.messages) <= 10
        parent_turns = [
            dialogue.reply_to_turn,
            *(message.turn for message in dialogue.messages),
        ]
        actual += [
            (message.turn, parent, message.text)
            for message, parent in zip(dialogue.messages, parent_turns)
        ]
    assert sorted(actual) == list(zip(range(300), parents, bodies))


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "word " * 300_000 + "end"
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "user", "b"),
        (1, 1, "assistant", "a"),
    ] * 2
    rows += [
        (None, 0, "user", "alone"),
        (None, 1, "user", "> alone\ntoo"),
        (2, 0, "user", ">" * 50_000 + f"x\n{long_text}"),
    ]
    assert collect_sorted_rows(
        format_dialogues(table(spark, rows, MESSAGES_SCHEMA)), "conv_id", "text"
    ) == [
        (1, "<|unknown|>\n\n<|assistant|>\na\n<|user|>\nb\n<|user|>\nlast"),
        (2, f"<|user|>\n{long_text}"),
        (None, "<|user|>\nalone"),
        (None, "<|user|>\ntoo"),
    ]


def test_handles_empty_input(spark):
    assert collect_rows(format_dialogues(table(spark, [], MESSAGES_SCHEMA))) == []
