import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_DOCS, generate_prose, token_ids
from vinledger.llm import tokenizing
from vinledger.llm.tokenizing import Encoder, Vocabulary

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\v\x1c\x85\xa0\u1680\u2003\u3000'.1é漢—",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    "the",
]
EDGE_CASE_FRAGMENTS += ["<|endoftext|>", "\n\n<|endoftext|>", "<", "|endoftext|>"]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=20
).map("".join)


@pytest.fixture(scope="module")
def encoder(vocabulary) -> Encoder:
    assert vocabulary.token_bytes is not None
    return Encoder(vocabulary, end_id=1)


def assert_matches_tokenizer(
    encoder: Encoder, texts: list[str], end_id: int, *tokenizer_file: str
) -> None:
    ids, lengths = encoder.encode(pa.array(texts, pa.string()))
    expected = [token_ids(text, end_id, *tokenizer_file) for text in texts]
    assert lengths.tolist() == list(map(len, expected))
    assert ids.tolist() == [token for tokens in expected for token in tokens]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(TEXT_STRATEGY, max_size=6))
def test_per_word_encoding_matches_full_text_tokenization(encoder, texts):
    assert_matches_tokenizer(encoder, texts, 1)


def test_word_cache_eviction_does_not_change_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED_WORDS", 400)
    for seed in range(8):
        assert_matches_tokenizer(encoder, [generate_prose(seed, 500)], 1)


def test_special_tokens_are_encoded_as_text_only_when_enabled(encoder):
    texts = pa.array(["<|endoftext|>"])
    assert encoder.encode(texts)[1].tolist() == [2]

    ids, _ = Encoder(Vocabulary.load(specials_as_text=True), end_id=1).encode(texts)
    pieces = [token_ids(piece, 1)[:-1] for piece in ("<|", "endoftext", "|>")]
    assert ids.tolist() == [*(token for piece in pieces for token in piece), 1]


def test_supports_alternate_tokenizer_and_large_end_id():
    tokenizer_file = "word_bpe_49k.json"
    vocabulary = Vocabulary.load(f"{os.environ['TOKENIZER_DIR']}/{tokenizer_file}")
    texts = [text or "" for _, text in EDGE_CASE_DOCS]
    assert_matches_tokenizer(Encoder(vocabulary, 70_000), texts, 70_000, tokenizer_file)
