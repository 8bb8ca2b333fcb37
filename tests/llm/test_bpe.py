import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reissue.llm.bpe import Encoder, decode, encode
from reissue.llm.pretokenize import Pretokenizer
from reissue.llm.ragged import RaggedArray
from reissue.llm.vocabulary import Vocabulary, get_tokenizer_path
from tests.builders import collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        *"''' stmdrevlSé語1٣.-\n\t\x1c\x85\xa0😀",
        "  ",
        "'ll",
        "<|endoftext|>",
        "<|endof",
        "text|>",
    ]
)
TEXT_BATCHES = st.lists(
    st.lists(EDGE_CASE_FRAGMENTS, max_size=25).map("".join) | st.text(max_size=40),
    max_size=6,
)
HYPOTHESIS_SETTINGS = settings(deadline=None, max_examples=200, database=None)


@pytest.fixture(scope="module")
def ranks():
    return Vocabulary.from_ranks(get_tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test",
        pat_str=PRETOKENIZER_PATTERN,
        mergeable_ranks=ranks.whole,
        special_tokens={},
    )


@pytest.fixture(scope="module")
def encoder(ranks):
    return Encoder(ranks)


@pytest.fixture(scope="module")
def from_json():
    path = get_tokenizer_path("byte_bpe_50k.json")
    return Encoder(Vocabulary.from_json(path), max_cached=50), Tokenizer.from_file(
        str(path)
    )


def encode_texts(encoder, texts):
    return (
        encoder.encode(RaggedArray.from_binary(pa.array(texts, pa.string())))
        .to_lists()
        .to_pylist()
    )


@HYPOTHESIS_SETTINGS
@given(texts=TEXT_BATCHES)
def test_rank_based_encoding_matches_tiktoken(encoder, library, texts):
    assert encode_texts(encoder, texts) == [
        library.encode_ordinary(text) for text in texts
    ]


@HYPOTHESIS_SETTINGS
@given(texts=TEXT_BATCHES)
def test_merge_based_encoding_matches_hf_tokenizers_with_cache_overflow(
    from_json, texts
):
    encoder, hf_tokenizer = from_json
    assert encode_texts(encoder, texts) == [
        hf_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_pretokenizer_matches_hf_tokenizers_across_code_points(from_json):
    code_points = [*range(0xD800), *range(0xE000, 0x33500), 0xE0001, 0x10FFFF]
    text = "".join(f"a{chr(code_point)}1" for code_point in code_points)
    data = RaggedArray.from_binary(pa.array([text]))
    expected = [
        len(pretoken)
        for pretoken, _ in from_json[1].pre_tokenizer.pre_tokenize_str(text)
    ]
    starts = Pretokenizer().piece_starts(data).tolist()
    assert [
        end - start
        for start, end in zip(starts, [*starts[1:], len(data.values)], strict=True)
    ] == expected


def test_merges_match_tiktoken_across_pretoken_lengths(encoder, library):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in ("a", "ethé", "-=")
        for size in (*range(140), 3_000)
    ]
    assert encode_texts(encoder, texts) == [
        library.encode_ordinary(text) for text in texts
    ]


def test_encode_decode_round_trips_with_correct_offsets(spark, ranks, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(random.Random(0), 90_000)]),
        (None, "It's unnamed"),
        (3, "one"),
    ]
    result_df = decode(encode(make_documents_df(spark, rows), ranks), ranks)
    actual = collect_sorted(
        result_df, "doc_id", "text", "ids", "offsets", "decoded", "row"
    )
    assert len(actual) == len(rows)
    for _, text, ids, offsets, decoded, passthrough in actual:
        assert (ids, decoded, passthrough) == (
            library.encode_ordinary(text or ""),
            (text or "").encode(),
            "theirs",
        )
        assert all(
            decoded.startswith(ranks.spellings[token], start)
            for token, start in zip(ids, offsets, strict=True)
        )
    assert decode(encode(make_documents_df(spark, []), ranks), ranks).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_json(get_tokenizer_path("word_bpe_49k.json"))
