"""Byte-level BPE, backed by a SentencePiece model serialised directly from a rank file.

Each byte is mapped to a unique character so that pieces can be represented as strings.
SentencePiece merges the highest-scoring adjacent pair first, so using the negative rank as the
score and disabling normalisation reproduces the byte-level BPE merge order. No training is needed.
"""

import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from curbflow.llm.arrays import (
    concatenate_parts,
    flatten,
    to_int_list_array,
    pack,
    unpack,
)
from curbflow.llm.vocabulary import BYTE_RANKS_FILE, parse_rank_file, read_vocabulary
from curbflow.llm.words import WordCache, sanitise_text
from curbflow.llm.workers import make_arrow_udf

# Pre-tokenisation regex for the 50k rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map bytes to U+0100 through U+01FF, none of which SentencePiece treats specially.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_CHAR.items()}

# Protobuf wire types, then field numbers and enum values from the SentencePiece model format.
_VARINT, _SIZED, _FLOAT = 0, 2, 5
_MODEL_PIECE = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_TRAINER_MODEL_KIND = 3
_NORMALIZER_NAME = 1
_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACE = 4
_ESCAPE_SPACE = 5
_NORMAL_PIECE, _UNKNOWN_PIECE = 1, 2
_BPE_MODEL = 2

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _encode_protobuf_message(fields: dict[int, int | float | bytes]) -> bytes:
    encoded = b""
    for field_num, value in fields.items():
        if isinstance(value, bytes):
            encoded += (
                _encode_varint(field_num << 3 | _SIZED)
                + _encode_varint(len(value))
                + value
            )
        elif isinstance(value, float):
            encoded += _encode_varint(field_num << 3 | _FLOAT) + struct.pack(
                "<f", value
            )
        else:
            encoded += _encode_varint(field_num << 3 | _VARINT) + _encode_varint(value)
    return encoded


def _bytes_to_chars(data: bytes) -> str:
    return data.decode("latin-1").translate(_BYTE_TO_CHAR)


def serialise_model(pieces: list[bytes]) -> bytes:
    """Serialise a SentencePiece model whose token ids are the ranks of ``pieces``.

    The format requires an ``<unk>`` piece, which is appended last and never emitted.
    """
    entries = [
        (_bytes_to_chars(piece), -rank, _NORMAL_PIECE)
        for rank, piece in enumerate(pieces)
    ]
    messages = (
        _encode_protobuf_message(
            {_PIECE_TEXT: text.encode(), _PIECE_SCORE: float(score), _PIECE_KIND: kind}
        )
        for text, score, kind in [*entries, ("<unk>", 0, _UNKNOWN_PIECE)]
    )
    trainer = _encode_protobuf_message({_TRAINER_MODEL_KIND: _BPE_MODEL})
    normalizer = _encode_protobuf_message(
        {
            _NORMALIZER_NAME: b"identity",
            _DUMMY_PREFIX: 0,
            _REMOVE_EXTRA_SPACE: 0,
            _ESCAPE_SPACE: 0,
        }
    )
    specs = _encode_protobuf_message(
        {_MODEL_TRAINER: trainer, _MODEL_NORMALIZER: normalizer}
    )
    return (
        b"".join(_encode_protobuf_message({_MODEL_PIECE: piece}) for piece in messages)
        + specs
    )


def _split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before spaces followed by non-whitespace. Return segments and per-text offsets.

    ``SPLIT_PATTERN`` always starts a pre-token there, so segments can be encoded independently.
    """
    data, text_offsets = unpack(texts, np.uint8)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    next_byte = data[spaces + 1]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[
        spaces[(next_byte > ord(" ")) & ~np.isin(next_byte, _UNICODE_SPACE_LEAD_BYTES)]
    ] = True
    is_split[text_offsets] = True
    split_offsets = np.flatnonzero(is_split)
    return pack(data, split_offsets).cast(pa.string()), np.searchsorted(
        split_offsets, text_offsets
    )


class _Encoder:
    """Batch text encoder. Caches encoded segments when using the default pattern."""

    def __init__(self, model_file: bytes, pattern: str):
        self._model = SentencePieceProcessor(model_proto=model_file)
        self._ranks = {
            piece: n for n, piece in enumerate(_bytes_by_id(model_file).to_pylist())
        }
        self._pre_tokens = regex.compile(pattern).findall
        self._known = WordCache(self._packed) if pattern == SPLIT_PATTERN else None

    def _packed(self, texts: list[str]) -> Iterator[bytes]:
        for text in texts:
            ids = array("i")
            for pre_token in map(str.encode, self._pre_tokens(text)):
                # Emit an in-vocabulary pre-token as one token, even if no merges would produce it.
                rank = self._ranks.get(pre_token)
                ids.extend(
                    self._model.encode(_bytes_to_chars(pre_token))
                    if rank is None
                    else [rank]
                )
            yield ids.tobytes()

    def encode(self, texts: pa.Array) -> pa.Array:
        if self._known is None:
            packed = pa.array(self._packed(texts.to_pylist()), pa.large_binary())
        else:
            segments, offsets = _split_segments(texts)
            deduped = segments.dictionary_encode()
            packed = concatenate_parts(
                self._known.lookup(deduped.dictionary), deduped.indices, offsets
            )
        return to_int_list_array(*unpack(packed, np.int32))


@lru_cache(maxsize=1)
def _build_model_file(rank_file: bytes) -> bytes:
    return serialise_model(parse_rank_file(rank_file))


@lru_cache(maxsize=1)
def _get_encoder(model_file: bytes, pattern: str) -> _Encoder:
    return _Encoder(model_file, pattern)


@lru_cache(maxsize=1)
def _bytes_by_id(model_file: bytes) -> pa.Array:
    model = SentencePieceProcessor(model_proto=model_file)
    pieces = model.id_to_piece(list(range(model.unk_id())))
    return pa.array(
        [piece.translate(_CHAR_TO_BYTE).encode("latin-1") for piece in pieces]
    )


def encode(
    text: Column | str, ranks_path: str | None = None, pattern: str = SPLIT_PATTERN
) -> Column:
    """Encode a text column as token ids, encoding each match of ``pattern`` independently.

    There are no special tokens. Null or empty text yields an empty array. Encoding is row-wise,
    so duplicate rows and other columns are unaffected.
    """
    model_file = _build_model_file(read_vocabulary(ranks_path, BYTE_RANKS_FILE))

    def encode_batch(texts: pa.Array) -> pa.Array:
        return _get_encoder(model_file, pattern).encode(texts)

    return make_arrow_udf(encode_batch, "array<int>")(sanitise_text(text))


def decode(token_ids: Column | str, ranks_path: str | None = None) -> Column:
    """Decode token ids to bytes. Cast the result to a string to get the text.

    A null array decodes to empty bytes. A row with a null or out-of-vocabulary id decodes to null.
    """
    model_file = _build_model_file(read_vocabulary(ranks_path, BYTE_RANKS_FILE))

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        pieces = _bytes_by_id(model_file)
        ids, offsets = flatten(id_lists)
        in_vocab = (ids >= 0) & (ids < len(pieces))
        decoded = concatenate_parts(
            pieces, np.where(in_vocab, ids, 0).astype(np.int32), offsets
        )
        null_mask = np.zeros(len(decoded), bool)
        null_mask[np.searchsorted(offsets, np.flatnonzero(~in_vocab), "right") - 1] = (
            True
        )
        return decoded.take(pa.array(np.arange(len(decoded)), mask=null_mask))

    return make_arrow_udf(decode_batch, "binary")(token_ids)
