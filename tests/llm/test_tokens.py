"""Tests comparing chunked tokenization with the reference tokenizers' full-text encoding."""

import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, sort_nulls_first, create_test_df, prose
from tests.support.tables import values
from tillhouse.llm import queries
from tillhouse.llm.tokens import ENCODERS, count_tokens, encode_in_chunks

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
# Inputs most sensitive to chunk boundaries: repeated characters, contractions, special tokens and multibyte characters.
FRAGMENTS = [
    " ",
    "  ",
    "\n\n",
    "\t",
    "'s",
    "'ll",
    "'",
    "<|endoftext|>",
    "</s>",
    "🙂",
    "東京",
    "é",
    "12",
    "ab" * 40,
    "the",
]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_reference_encoder(name):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=get_tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_chunked_encoding_matches_full_text_encoding(name):
    rng = random.Random(7)
    encode = load_reference_encoder(name)
    encoder = ENCODERS[name.rpartition(".")[2]](
        Path(get_tokenizer_path(name)).read_bytes()
    )
    texts = ["".join(rng.choices(FRAGMENTS, k=300)) for _ in range(40)] + [
        "x" * 3000,
        " " * 3000,
        "'s" * 1500,
    ]
    for text in texts:
        chunks = encode_in_chunks(
            encoder,
            text,
            chunk_chars=rng.randint(60, 200),
            overlap_chars=rng.randint(1, 59),
        )
        assert [token for chunk in chunks for token in chunk] == encode(text)


def test_long_text_is_encoded_in_bounded_chunks():
    encoder = ENCODERS["json"](
        Path(get_tokenizer_path(TOKENIZER_FILES[0])).read_bytes()
    )
    assert (
        max(
            map(
                len,
                encode_in_chunks(encoder, prose(random.Random(1), 20_000), 1000, 100),
            )
        )
        < 1000
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_counts_tokens_for_every_row(spark, name):
    rng = random.Random(1)
    encode = load_reference_encoder(name)
    fuzzed_texts = ("".join(rng.choices(FRAGMENTS, k=12)) for _ in range(800))
    rows = [*EDGE_CASE_ROWS, *enumerate(fuzzed_texts), (1, prose(rng, 60_000))]
    counts_df = count_tokens(create_test_df(spark, rows), get_tokenizer_path(name))
    expected = ((doc_id, len(encode(text or "")), "extra") for doc_id, text in rows)
    assert values(counts_df, "doc_id", "n_tokens", "tokens") == sort_nulls_first(
        expected
    )
    assert count_tokens(create_test_df(spark, []), get_tokenizer_path(name)).isEmpty()


def test_token_counts_query_matches_reference_tokenizer(spark, small_shop):
    rows = values(queries.read_table(spark, small_shop, "documents"), "doc_id", "text")
    encode = load_reference_encoder(TOKENIZER_FILES[0])
    expected = [
        (doc_id, len(text.encode()), count := len(encode(text)), count > 512)
        for doc_id, text in rows
    ]
    assert values(queries.token_counts(spark, small_shop)) == expected
