"""Split a message into original and quoted text, hashing passages so quotes can be matched to their source."""

import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import Column

from scoregap.llm.batches import map_texts

_QUOTE_PREFIX_PATTERN = re.compile(r"(?:[ \t]*>)*")
_ATTRIBUTION_PATTERN = re.compile(
    r"(?i)\b(?:wrote|writes|said|schrieb|a écrit|escribió)\b[^:]{0,80}:\s*$"
)
_SENTENCE_END_PATTERN = re.compile(r"(?<=[.!?]) ")

_PASSAGE_TYPE = pa.struct(
    [("passage", pa.int64()), ("level", pa.int32()), ("length", pa.int32())]
)
_PARSED_MESSAGE_TYPE = pa.struct(
    [
        ("body", pa.string()),
        ("own", pa.list_(pa.int64())),
        ("quoted", pa.list_(_PASSAGE_TYPE)),
    ]
)


def _parse_quote_levels(text: str) -> list[tuple[int, str]]:
    """Return each line's quote level (leading `>` count) and content, dropping attributions such as "Ana wrote:"."""
    lines, level_below = [], 0
    for line in reversed(text.split("\n")):
        prefix = _QUOTE_PREFIX_PATTERN.match(line)[0]
        level = prefix.count(">")
        content = line[len(prefix) :]
        if not (level < level_below and _ATTRIBUTION_PATTERN.search(content)):
            lines.append((level, content))
        if content.strip():
            level_below = level
    return lines[::-1]


def _hash_passages(paragraph: list[str]) -> Iterator[tuple[int, int]]:
    """Yield the hash and length of a paragraph, its lines and its sentences, after normalizing case and whitespace."""
    lines = [" ".join(line.casefold().split()) for line in paragraph]
    full_text = " ".join(lines)
    for passage in dict.fromkeys(
        [full_text, *lines, *_SENTENCE_END_PATTERN.split(full_text)]
    ):
        yield xxhash.xxh3_64_intdigest(passage.encode()) - 2**63, len(passage)


def parse_message(text: str) -> tuple[str, list[int], list[tuple[int, int, int]]]:
    """Return the unquoted text, the hashes of its passages, and the (hash, level, length) of each quoted passage."""
    lines = _parse_quote_levels(text)
    body_hashes, quoted_passages = set(), set()
    for (level, has_text), paragraph in groupby(
        lines, lambda line: (line[0], bool(line[1].strip()))
    ):
        for passage_hash, length in (
            _hash_passages([content for _, content in paragraph]) if has_text else ()
        ):
            if level:
                quoted_passages.add((passage_hash, level, length))
            else:
                body_hashes.add(passage_hash)
    return (
        "\n".join(content for level, content in lines if not level).strip(),
        sorted(body_hashes),
        sorted(quoted_passages),
    )


def parse_message_column(text: Column | str) -> Column:
    """Apply `parse_message` to a text column, returning a struct of `body`, `own` and `quoted`."""
    schema = "struct<body string, own array<long>, quoted array<struct<passage long, level int, length int>>>"
    return map_texts(
        lambda texts: pa.array(
            map(parse_message, texts.to_pylist()), _PARSED_MESSAGE_TYPE
        ),
        text,
        schema,
    )
