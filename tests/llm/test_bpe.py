import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tapehouse.llm.bpe import Encoder, Vocabulary, decode_tokens, encode
from tapehouse.llm.perfect_hash import MinimalPerfectHash
from tests.llm.texts import TextGenerator, create_corpus_df

EDGE_CASE_TEXTS = [
    None,
    "",
    "same",
    "same",
    "It's 12,345.6  naïve\t\r\n\n  日本語 👩‍👩‍👧 <|endoftext|> \x00\x1c\x1f\x85\xa0\u2028 end ",
    "a" * 20_000,
    " " * 999 + "x",
    TextGenerator(1).prose(5_000),
]


@given(st.sets(st.binary(max_size=6), min_size=1, max_size=200))
def test_perfect_hash_maps_each_key_to_unique_slot(keys):
    table = MinimalPerfectHash(list(keys))
    assert sorted(map(table.slot, keys)) == list(range(len(keys)))


@settings(max_examples=500, deadline=None)
@given(text=st.text(st.characters(max_codepoint=0x7FF)) | st.text("aab ='s\n1"))
def test_token_ids_match_tiktoken(vocabulary, tiktoken_encoding, text):
    assert Encoder(vocabulary).encode(
        text
    ).tolist() == tiktoken_encoding.encode_ordinary(text)


def test_matches_whole_token_unreachable_by_merges():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"abc": 256, b"aa": 257}
    vocabulary = Vocabulary(ranks)
    assert vocabulary.piece_ids(b"abc") == [256]
    assert vocabulary.piece_ids(b"aaabc") == [257, *b"abc"]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})


def test_edge_case_texts_round_trip(spark, vocabulary, tiktoken_encoding):
    documents_df = create_corpus_df(spark, EDGE_CASE_TEXTS).withColumn(
        "token_ids", F.lit("clash")
    )
    encoded_df = encode(documents_df, vocabulary)
    rows = encoded_df.withColumn(
        "back", decode_tokens(F.col("token_ids"), vocabulary)
    ).collect()
    assert encoded_df.columns == documents_df.columns and len(rows) == len(
        EDGE_CASE_TEXTS
    )
    for row in rows:
        assert row.token_ids == tiktoken_encoding.encode_ordinary(row.text or "")
        assert row.back.decode() == (row.text or "")


def test_arrays_with_nulls_decode_to_null(spark, vocabulary):
    token_ids_df = spark.createDataFrame(
        [([64],), (None,), ([64, None],), ([],)], "ids array<int>"
    )
    decoded_rows = (
        token_ids_df.coalesce(1)
        .select(decode_tokens(F.col("ids"), vocabulary))
        .collect()
    )
    assert [row[0] for row in decoded_rows] == [b"a", None, None, b""]


def test_encode_handles_empty_input(spark, vocabulary):
    assert encode(create_corpus_df(spark, []), vocabulary).collect() == []
