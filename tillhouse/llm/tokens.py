"""Count tokens in texts of any length by resynchronising overlapping chunks.

A tokenizer needs about a hundred times a text's size in memory, so long texts are encoded in
overlapping chunks. Splitting a text changes the tokens near the split, so two chunks are merged only
at a boundary that is guaranteed to exist when the full text is encoded:

- A tokenizer first splits a text into pre-tokens, scanning from left to right, and then encodes each
  pre-token independently. Two scans that start a pre-token at the same character match from there on.
- By induction, the left chunk's scan matches that of the full text, except near its end, where a special
  token or a look-ahead may be truncated. Boundaries within that margin of a chunk's end are not used.

As a safeguard, both chunks must also produce the same tokens for the span before the merge point. If the
overlap contains no such boundary, it is doubled until it does or the text ends.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm.batches import byte_view, from_byte_view, iter_slice_bounds, run_sums
from tillhouse.llm.columns import text_or_empty
from tillhouse.sources.files import Folder

MAX_TOKENIZER_BYTES = 128 << 20

# Exceeds the number of characters that any split pattern reads past the end of a match.
_LOOK_AHEAD = 8
_ENCODE_BATCH_BYTES = 1 << 16
# Words are deduplicated within batches of this size, so each is encoded only once per batch.
_WORD_DEDUP_BATCH_BYTES = 16 << 20


class Chunk(NamedTuple):
    """Token ids of ``text[start:end]``, with a map from each pre-token's text offset to its first token's index."""

    start: int
    end: int
    ids: list[int]
    boundaries: dict[int, int]


class JsonEncoder:
    """Encoder for a ``tokenizers`` JSON file. Special tokens in the text are recognised, but none are added."""

    def __init__(self, content: bytes) -> None:
        # Each Spark task has one core, so the library's own threads would only cause contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.reach = _LOOK_AHEAD + max(
            (len(token.content) for token in added_tokens), default=0
        )
        pre_tokenizer = self._tokenizer.pre_tokenizer
        # The byte-level regex has no look-behind, and no match spans a visible character followed by a space.
        self.words_stand_alone = (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not any(token.rstrip or " " in token.content for token in added_tokens)
        )

    def counts(self, texts: list[str]) -> list[int]:
        """Return the token count of each text, encoded without chunking."""
        return [
            len(tokens)
            for tokens in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def chunk(self, text: str, start: int, end: int) -> Chunk:
        """Encode ``text[start:end]``."""
        tokens = self._tokenizer.encode(text[start:end], add_special_tokens=False)
        word_ids = tokens.word_ids
        offsets = tokens.offsets
        word_starts = (
            i for i in range(1, len(word_ids)) if word_ids[i] != word_ids[i - 1]
        )
        return Chunk(
            start, end, tokens.ids, {start + offsets[i][0]: i for i in word_starts}
        )


class SentencePieceEncoder:
    """Encoder for a SentencePiece model. Pre-tokens begin at the first space after a word."""

    _SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
    words_stand_alone = False

    def __init__(self, content: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=content)
        pieces = self._model.id_to_piece(list(range(self._model.vocab_size())))
        self._splits_at_spaces = not any(
            self._SPACE in piece.lstrip(self._SPACE) for piece in pieces
        )
        self.reach = _LOOK_AHEAD + max(map(len, pieces))

    def counts(self, texts: list[str]) -> list[int]:
        """Return the token count of each text, encoded without chunking."""
        return [len(self._model.encode(text)) for text in texts]

    def chunk(self, text: str, start: int, end: int) -> Chunk:
        """Encode ``text[start:end]``. The chunk has no boundaries if the model's pieces can span words."""
        tokens = self._model.encode(text[start:end], out_type="offset_mapping")
        pieces = tokens["pieces"] if self._splits_at_spaces else []
        word_starts = (
            i
            for i in range(1, len(pieces))
            if pieces[i][0] == self._SPACE != pieces[i - 1][-1]
        )
        return Chunk(
            start,
            end,
            tokens["ids"],
            {start + tokens["offsets"][i][0]: i for i in word_starts},
        )


Encoder = JsonEncoder | SentencePieceEncoder
ENCODERS = {"json": JsonEncoder, "model": SentencePieceEncoder}


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full ``text``, without a shuffle.

    Null and empty texts have 0 tokens, and invalid UTF-8 bytes are treated as U+FFFD. Each row is
    counted independently and keeps its other columns; an existing ``n_tokens`` is replaced.

    Args:
        tokenizer_path: A ``tokenizers`` ``.json`` file or a SentencePiece ``.model`` file, on any file
            system that Spark can read. It is broadcast, so its size is limited to ``MAX_TOKENIZER_BYTES``.
        chunk_chars: Longer texts are encoded in chunks of about this length.
        overlap_chars: Initial overlap between chunks. Neither length affects the result.
    """
    encoder_cls = ENCODERS.get(tokenizer_path.rpartition(".")[2])
    if encoder_cls is None or not 0 < overlap_chars < chunk_chars:
        raise ValueError(
            "Expected a .json or .model tokenizer, and an overlap that is shorter than a chunk."
        )
    spark, (folder, filename) = docs.sparkSession, os.path.split(tokenizer_path)
    tokenizer_bc = spark.sparkContext.broadcast(
        Folder(spark, folder or ".").read_bytes(filename, MAX_TOKENIZER_BYTES)
    )

    @F.arrow_udf("bigint")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_cls(tokenizer_bc.value)
        for batch in batches:
            sub_batches = (
                batch[start:end]
                for start, end in iter_slice_bounds(batch, _WORD_DEDUP_BATCH_BYTES)
            )
            yield pa.array(
                np.concatenate(
                    [
                        _count_batch_tokens(encoder, texts, chunk_chars, overlap_chars)
                        for texts in sub_batches
                    ]
                )
            )

    return docs.withColumn("n_tokens", token_count(F.make_valid_utf8(text_or_empty())))


def encode_in_chunks(
    encoder: Encoder, text: str, chunk_chars: int, overlap_chars: int
) -> Iterator[list[int]]:
    """Yield the token ids of the full text in consecutive, non-overlapping segments."""
    left = encoder.chunk(text, 0, chunk_chars)
    emit_start = 0
    overlap = overlap_chars
    while left.end < len(text):
        right = encoder.chunk(text, left.end - overlap, left.end + chunk_chars)
        boundary = _find_stable_boundary(left, right, encoder.reach)
        if boundary is None:
            left = encoder.chunk(text, left.start, left.end + overlap)
            overlap = 2 * overlap
        else:
            yield left.ids[emit_start : left.boundaries[boundary]]
            left = right
            emit_start = right.boundaries[boundary]
            overlap = overlap_chars
    yield left.ids[emit_start:]


def _find_stable_boundary(left: Chunk, right: Chunk, margin: int) -> int | None:
    """Return the last shared pre-token boundary unaffected by chunking, if the tokens just before it match."""
    shared_offsets = left.boundaries.keys() & right.boundaries.keys()
    safe_offsets = sorted(
        offset
        for offset in shared_offsets
        if right.start + margin <= offset <= left.end - margin
    )
    if len(safe_offsets) < 2:
        return None
    left_ids, right_ids = (
        chunk.ids[
            chunk.boundaries[safe_offsets[-2]] : chunk.boundaries[safe_offsets[-1]]
        ]
        for chunk in (left, right)
    )
    return safe_offsets[-1] if left_ids == right_ids else None


def _count_batch_tokens(
    encoder: Encoder, texts: pa.Array, chunk_chars: int, overlap_chars: int
) -> np.ndarray:
    is_long = pc.utf8_length(texts).to_numpy() > chunk_chars
    counts = np.empty(len(texts), np.int64)
    for i in np.flatnonzero(is_long):
        counts[i] = sum(
            map(
                len,
                encode_in_chunks(encoder, texts[i].as_py(), chunk_chars, overlap_chars),
            )
        )
    count_short_texts = (
        _count_tokens_by_word if encoder.words_stand_alone else _count_tokens_by_text
    )
    counts[~is_long] = count_short_texts(encoder, texts.filter(~is_long))
    return counts


def _count_tokens_by_text(encoder: Encoder, texts: pa.Array) -> np.ndarray:
    batches = (
        texts[start:end].to_pylist()
        for start, end in iter_slice_bounds(texts, _ENCODE_BATCH_BYTES)
    )
    return np.fromiter(
        (count for batch in batches for count in encoder.counts(batch)), np.int64
    )


def _count_tokens_by_word(encoder: Encoder, texts: pa.Array) -> np.ndarray:
    """Split before each space that follows a visible ASCII character, and encode each distinct word once."""
    data, offsets = byte_view(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (data[1:] == ord(" ")) & (data[:-1] >= ord("!")) & (data[:-1] <= ord("~"))
    )
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = from_byte_view(data, word_offsets, pa.string()).dictionary_encode()
    counts = _count_tokens_by_text(encoder, words.dictionary)[words.indices.to_numpy()]
    return run_sums(counts, np.diff(np.searchsorted(word_offsets, offsets)))
