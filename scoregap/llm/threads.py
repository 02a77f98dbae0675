"""Reconstruct reply threads from quotations and format them as chat dialogues with the quotes removed.

Quoted passages are hashed and joined to their source messages to find each message's parent. The reply tree is
then split into branches, each a dialogue in which every message replies to the previous one. No step collects a
whole conversation, so conversations of any length are distributed across tasks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoregap.llm.numbering import with_global_row_number
from scoregap.llm.quotes import parse_message_column
from scoregap.operators.frames import aggregate, with_columns, project
from scoregap.operators.staging import stage


def _parse_and_number_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate and parse messages, then assign consecutive row numbers ordered by conversation and turn."""
    columns = "conv_id", "turn", "role", "text"
    order = "conv_id", F.asc_nulls_last("turn"), "role", "digest"
    hashed = with_columns(
        messages.select(*columns), digest="xxhash64(text, text IS NULL)"
    ).repartitionByRange(*order)
    deduped = hashed.dropDuplicates([*columns[:3], "digest"]).sortWithinPartitions(
        *order
    )
    numbered = with_global_row_number(
        deduped.select(*columns[:3], parse_message_column("text").alias("parsed"))
    )
    return numbered.select(*columns[:3], "parsed.*", "number")


def _find_quoted_parents(numbered: DataFrame) -> DataFrame:
    """Find the earlier message each message quotes (`quoted_number`), ranked by outermost level, then quoted length."""
    passages = project(numbered, "conv_id", "number", passage="explode(own)").filter(
        "conv_id IS NOT NULL"
    )
    originals = stage(
        aggregate(passages, ["conv_id", "passage"], original="min(number)")
    ).frame
    quotes = numbered.selectExpr("conv_id", "number", "inline(quoted)")
    matched_quotes = quotes.join(originals, ["conv_id", "passage"]).filter(
        "original < number"
    )
    candidates = aggregate(
        matched_quotes, ["number", "original", "level"], length="sum(length)"
    )
    return aggregate(
        candidates,
        ["number"],
        quoted_number="max(struct(-level, length, original)).original",
    )


def _resolve_parents(numbered: DataFrame) -> DataFrame:
    children = numbered.select("conv_id", "number").join(
        _find_quoted_parents(numbered), "number", "left"
    )
    parents = project(
        numbered, parent_conv="conv_id", parent_number="number", parent_turn="turn"
    )
    is_parent = F.expr(
        "parent_number = coalesce(quoted_number, number - 1) AND parent_conv = conv_id"
    )
    linked = children.join(parents, is_parent, "left")
    return project(
        linked,
        "number",
        "parent_number",
        "parent_turn",
        by_quote="quoted_number IS NOT NULL",
    )


def link_replies(messages: DataFrame) -> DataFrame:
    """Return each distinct message's `conv_id`, `turn`, `role`, `body` (quotes removed), `number` and parent.

    The parent (`parent_number`, `parent_turn`) is the earlier message it quotes in the same conversation if
    `by_quote` is true, and otherwise the previous message. A passage written in several messages is attributed to
    the earliest one.
    """
    numbered = _parse_and_number_messages(messages)
    return numbered.drop("own", "quoted").join(_resolve_parents(numbered), "number")


def _resolve_block_heads(block: pa.Table) -> pa.Table:
    """Resolve each message's `head` by pointer jumping within this block, accumulating its depth."""
    numbers, heads = (
        block.sort_by("number")[name].to_numpy().copy() for name in ("number", "head")
    )
    depths = (heads != numbers).astype(np.int64)
    is_resolved = heads == numbers
    while (pending := np.flatnonzero(~is_resolved & (heads >= numbers[0]))).size:
        ancestors = heads[pending] - numbers[0]
        depths[pending] += depths[ancestors]
        heads[pending], is_resolved[pending] = heads[ancestors], is_resolved[ancestors]
    return pa.table(
        {"number": numbers, "head": heads, "depth": depths, "settled": is_resolved}
    )


def _assign_branches(linked: DataFrame, block_rows: int) -> DataFrame:
    """Compute each message's `head` (the first message of its branch) and its `depth` in that branch.

    The first reply to a message continues its branch, and later replies start new ones. Paths are resolved within
    blocks of consecutive messages first, then across blocks by pointer jumping.
    """
    first_replies = aggregate(
        linked.filter("parent_number IS NOT NULL"),
        ["parent_number"],
        number="min(number)",
    )
    edges = linked.select("number").join(first_replies, "number", "left")
    blocks = project(
        edges,
        "number",
        head="coalesce(parent_number, number)",
        block=f"number DIV {block_rows}",
    )
    paths = blocks.groupBy("block").applyInArrow(
        _resolve_block_heads, "number long, head long, depth long, settled boolean"
    )
    while (state := stage(paths, open="count_if(NOT settled)")).measures["open"]:
        active = project(
            state.frame.filter("NOT settled"),
            start="number",
            number="head",
            climbed="depth",
        )
        jumped = project(
            active.join(state.frame, "number"),
            "head",
            "settled",
            number="start",
            depth="depth + climbed",
        )
        paths = state.frame.filter("settled").unionByName(jumped)
    return state.frame


def format_dialogues(
    messages: DataFrame, part_messages: int = 512, block_rows: int = 4096
) -> DataFrame:
    """Format messages (`conv_id`, `turn`, `role`, `text`) as dialogues in reply order, with quotes removed.

    Returns one row per conversation branch and `part` of up to `part_messages` messages; each message is in exactly
    one row. The columns are `conv_id`, `branch_id`, `part`, `reply_to_turn` (the first message's parent turn),
    `n_messages`, `n_quote_links`, `messages` (turn, role, text) and `text`, rendered as `<|role|>` blocks.

    Null text is treated as empty, a null role is rendered as `unknown`, and null turns sort last. Ties on turn are
    broken by role and a hash of the text, and duplicate rows are dropped. A message with a null `conv_id` forms its
    own dialogue. Unmatched quotes are also removed. Other columns are ignored, and empty input yields no rows.
    """
    numbered = _parse_and_number_messages(messages)
    parents = stage(_resolve_parents(numbered)).frame
    threaded = numbered.join(parents, "number").join(
        _assign_branches(parents, block_rows), "number"
    )
    dialogues = aggregate(
        with_columns(threaded, branch_id="head", part=f"depth DIV {part_messages}"),
        ["conv_id", "branch_id", "part"],
        reply_to_turn="min_by(parent_turn, depth)",
        n_messages="count(*)",
        n_quote_links="count_if(by_quote)",
        messages="sort_array(collect_list(struct(depth, struct(turn, role, body AS text) AS message))).message",
    )
    format_expr = (
        r"concat('<|', coalesce(message.role, 'unknown'), '|>\n', message.text)"
    )
    return with_columns(
        dialogues,
        text=rf"array_join(transform(messages, message -> {format_expr}), '\n')",
    )
