"""Build SentencePiece unigram model files from predefined pieces, without training."""

import struct
from pathlib import Path

from farelake.llm.pieces import PieceVocabulary

# Piece type enum values from the SentencePiece model format.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


def small_vocabulary(
    path: Path, scores: dict[str, float], byte_fallback: bool
) -> PieceVocabulary:
    """Build a unigram model from the given pieces, special tokens and optional byte pieces."""
    pieces = [("<unk>", 0, UNKNOWN), ("<s>", 0, CONTROL), ("</s>", 0, CONTROL)]
    pieces += [(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256) if byte_fallback]
    return _write_and_load_model(
        path, pieces + [(piece, score, NORMAL) for piece, score in scores.items()]
    )


def make_unigram_copy(path: Path, vocabulary: PieceVocabulary) -> PieceVocabulary:
    """Copy the pieces and scores to a file that SentencePiece itself treats as a unigram model."""
    model = vocabulary.model
    type_checks = {
        UNKNOWN: model.is_unknown,
        CONTROL: model.is_control,
        BYTE: model.is_byte,
    }
    pieces = [
        (
            model.id_to_piece(i),
            score,
            next((t for t, check in type_checks.items() if check(i)), NORMAL),
        )
        for i, score in enumerate(vocabulary.scores.tolist())
    ]
    return _write_and_load_model(path, pieces)


def _write_and_load_model(
    path: Path, pieces: list[tuple[str, float, int]]
) -> PieceVocabulary:
    entries = (
        _encode_field(1, piece.encode())
        + b"\x15"
        + struct.pack("<f", score)
        + _encode_field(3, kind)
        for piece, score, kind in pieces
    )
    model_type = _encode_field(3, 1)
    byte_fallback = _encode_field(35, any(kind == BYTE for *_, kind in pieces))
    normalizer_spec = _encode_field(1, b"identity") + _encode_field(4, False)
    settings = _encode_field(2, model_type + byte_fallback) + _encode_field(
        3, normalizer_spec
    )
    path.write_bytes(b"".join(_encode_field(1, entry) for entry in entries) + settings)
    return PieceVocabulary(str(path))


def _encode_field(field_number: int, value: int | bytes) -> bytes:
    """Encode a single field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
