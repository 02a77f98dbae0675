"""Test byte-pair encoding against tiktoken, and decoding with round trips."""

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from scoregap.llm.bpe import SPLIT_PATTERN, Vocabulary
from scoregap.llm.unicode_patterns import compile_with_classes
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import make_documents, table, add_conflicting_columns

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def encoders(request):
    vocabulary = Vocabulary.load(request.param)
    reference = tiktoken.Encoding(
        "plain",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return vocabulary, reference.encode_ordinary


ANY_TEXT = st.text(st.characters(exclude_categories=["Cs"])) | st.text(
    "aab   \n\x1c\x85\u2003é's1\u0558"
)


@settings(deadline=None, database=None, derandomize=True)
@given(texts=st.lists(ANY_TEXT))
def test_encoding_matches_tiktoken(encoders, texts):
    vocabulary, reference_encode = encoders
    assert vocabulary.encode_texts(pa.array(texts, pa.string())).to_pylist() == list(
        map(reference_encode, texts)
    )


@pytest.mark.parametrize(
    "pattern", [r"\p{L}", r"\p{N}", r"\s", r"\S", r"[^\s\p{L}\p{N}]"]
)
def test_character_classes_match_tiktoken_for_all_code_points(pattern):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    reference = tiktoken.Encoding(
        "one class", pat_str=pattern, mergeable_ranks=BYTE_VOCAB, special_tokens={}
    )
    expected = set(reference.decode(reference.encode_ordinary(all_chars)))
    assert not expected.symmetric_difference(
        compile_with_classes(pattern).findall(all_chars)
    )


def test_edge_case_and_long_texts_round_trip(spark, encoders):
    vocabulary, reference_encode = encoders
    texts = [None, "", "same", "same", "<|endoftext|>", "🙂\x00中文"]
    texts += ["ab" * 3000, " " * 900 + "x", "Olá mundo. " * 250_000]
    encoded_df = add_conflicting_columns(
        make_documents(spark, texts), "ids"
    ).withColumn("ids", vocabulary.encode("text"))
    actual = (
        encoded_df.select("doc_id", "ids", vocabulary.decode("ids").alias("bytes"))
        .toArrow()
        .sort_by("doc_id")
    )
    assert actual["ids"].to_pylist() == [reference_encode(text or "") for text in texts]
    assert actual["bytes"].to_pylist() == [(text or "").encode() for text in texts]


def test_decoding_does_not_recompute_token_ids(spark):
    vocabulary = Vocabulary.of(BYTE_VOCAB)
    token_ids = vocabulary.encode("text")
    result_df = make_documents(spark, ["hi", None]).select(
        token_ids, vocabulary.decode(token_ids), vocabulary.round_trip("text")
    )
    assert (
        result_df._jdf.queryExecution().optimizedPlan().toString().count("makeValid")
        == 2
    )
    assert collect_sorted_rows(result_df) == [
        ([], b"", ([], True)),
        ([104, 105], b"hi", ([104, 105], True)),
    ]


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    vocabulary = Vocabulary.of(BYTE_VOCAB | {b"bc": 256, b"aa": 257, b"ab": 258})
    assert vocabulary.encode_texts(pa.array(["aaa", "abc", "aaab"])).to_pylist() == [
        [257, 97],
        [97, 256],
        [257, 258],
    ]


def test_unknown_ids_decode_to_null_and_empty_input_returns_no_rows(spark):
    vocabulary = Vocabulary.of(BYTE_VOCAB)
    token_ids_df = table(
        spark,
        enumerate([[104, 105], [], None, [104, None], [256], [-1]]),
        "row long, ids array<int>",
    )
    assert [
        row[1]
        for row in collect_sorted_rows(
            token_ids_df.select("row", vocabulary.decode("ids"))
        )
    ] == [b"hi", b"", *[None] * 4]
    assert make_documents(spark, []).select(vocabulary.encode("text")).count() == 0


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary.of({b"a": 0})
