"""Encode text to SentencePiece token ids and decode ids back to text."""

from __future__ import annotations

import os
import sys
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from reelmark.llm.arrays import flatten_bytes
from reelmark.llm.frames import sliced_udf
from reelmark.llm.piece_lattice import PieceLattice

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
_WORD_CACHE_SIZE = 500_000
_ID_BYTES = 4
_SPACE_KIND, _MARK_KIND = 1, 2


@dataclass(frozen=True)
class PieceModel:
    """A serialized unigram or BPE model. The SentencePiece library is used only to read it and normalize text."""

    content: bytes

    @classmethod
    def load(cls, path: str | Path | None = None) -> PieceModel:
        """Load a local model file, defaulting to the 32k model in ``TOKENIZER_DIR``."""
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
            ).read_bytes()
        )

    def __post_init__(self):
        proto = self.parsed()
        spec = proto.trainer_spec
        if (
            spec.model_type not in (spec.UNIGRAM, spec.BPE)
            or spec.treat_whitespace_as_suffix
        ):
            raise ValueError(
                "Only unigram and BPE models that put the space before a word are supported"
            )
        if any(
            piece.type in (piece.USER_DEFINED, piece.UNUSED) for piece in proto.pieces
        ):
            raise ValueError(
                "Models with user-defined or disabled pieces are not supported"
            )

    def parsed(self):
        return sentencepiece_model_pb2.ModelProto.FromString(self.content)


def encode(docs: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """Tokenize each full text, adding ``ids`` (identical to SentencePiece's output) and ``n_tokens``.

    Null text yields null ids and empty text an empty array; both have 0 tokens. Control pieces such as
    ``<s>`` are treated as plain text. Rows are encoded independently, including duplicates. Existing columns
    with the output names are replaced; all others are preserved.
    """
    ids = sliced_udf(lambda: _Encoder(model), "array<int>")(F.col(text))
    return docs.withColumn("ids", ids).withColumn(
        "n_tokens", F.coalesce(F.array_size("ids"), F.lit(0)).cast("long")
    )


def decode(rows: DataFrame, model: PieceModel, ids: str = "ids") -> DataFrame:
    """Add or replace ``decoded``, the text decoded from each row's token ids.

    The round trip is lossless if the model has byte fallback and no normalization, except that
    SentencePiece treats U+2581 as a space. A null array decodes to null. Null or out-of-vocabulary ids
    decode to the unknown piece, and invalid UTF-8 bytes decode to U+FFFD.
    """
    return rows.withColumn(
        "decoded", sliced_udf(lambda: _Decoder(model), "string")(F.col(ids))
    )


class _Encoder:
    def __init__(self, model: PieceModel):
        proto = model.parsed()
        spec = proto.trainer_spec
        scores = {
            piece.piece: piece.score
            for piece in proto.pieces
            if piece.type == piece.NORMAL
        }
        self.library = SentencePieceProcessor(model_proto=model.content)
        self.has_byte_pieces = spec.byte_fallback
        # Avoid a reference cycle with the lattice, which would keep its tables in worker memory after the task.
        encode_piece = partial(
            _encode_piece, self.library, scores, self.has_byte_pieces
        )
        self.lattice = PieceLattice(scores, spec.model_type == spec.BPE, encode_piece)
        self.kinds = _build_character_classes(scores)
        self.word_ids: dict[str, bytes] = {}

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, word_offsets = self._words(
            [self.library.normalize(text or "") for text in texts.to_pylist()]
        )
        dict_encoded = words.dictionary_encode()
        data, byte_offsets = flatten_bytes(
            self._ids_by_word(dict_encoded.dictionary.to_numpy(False).tolist()).take(
                dict_encoded.indices
            )
        )
        ids = data.view(np.int32)
        offsets = byte_offsets[word_offsets] // _ID_BYTES
        if not self.has_byte_pieces:
            # Collapse consecutive unknown characters within a text into a single unknown piece.
            is_unknown = ids == self.library.unk_id()
            drop_indices = np.setdiff1d(
                np.flatnonzero(is_unknown[1:] & is_unknown[:-1]) + 1, offsets
            )
            ids = np.delete(ids, drop_indices)
            offsets = offsets - drop_indices.searchsorted(offsets)
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), ids, mask=texts.is_null()
        )

    def _words(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize at boundaries that no piece spans, returning the words and each text's offset into them.

        Every lattice path passes through these boundaries, so each distinct word only needs to be segmented once.
        """
        joined = "".join(texts)
        starts = np.cumsum([0, *map(len, texts)])
        char_classes = self.kinds.take(np.frombuffer(joined.encode("utf-32-le"), "<u4"))
        is_boundary = np.ones(len(joined) + 1, bool)
        is_boundary[1:-1] = (char_classes[1:] != char_classes[:-1]) & (
            char_classes[:-1] != _SPACE_KIND
        )
        is_boundary[starts] = True
        boundaries = np.flatnonzero(is_boundary)
        data = np.frombuffer(f"{joined} ".encode(), np.uint8)
        offsets = np.flatnonzero(data & 0xC0 != 0x80)[boundaries]
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        )
        return words, boundaries.searchsorted(starts)

    def _ids_by_word(self, words: list[str]) -> pa.Array:
        cache = self.word_ids
        if len(cache) > _WORD_CACHE_SIZE:
            cache.clear()
        cached_ids = list(map(cache.get, words))
        cache.update(
            self.lattice.best_paths(
                word for word, ids in zip(words, cached_ids) if not ids
            )
        )
        return pa.array(
            [ids or cache[word] for word, ids in zip(words, cached_ids)], pa.binary()
        )


def _encode_piece(
    library: SentencePieceProcessor,
    pieces: Collection[str],
    has_byte_pieces: bool,
    text: str,
) -> bytes:
    """Return a piece's packed id. Out-of-vocabulary characters fall back to byte ids or the unknown id."""
    if text in pieces:
        return _pack_id(library.piece_to_id(text))
    if has_byte_pieces:
        return b"".join(
            _pack_id(library.piece_to_id(f"<0x{byte:02X}>")) for byte in text.encode()
        )
    return _pack_id(library.unk_id())


def _build_character_classes(pieces: Collection[str]) -> np.ndarray:
    """Assign each code point a class such that no piece mixes classes, ignoring its leading spaces."""
    char_classes = np.zeros(sys.maxunicode + 1, np.uint8)
    if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
        return char_classes
    # Punctuation gets its own class, along with any character that transitively shares a piece with it.
    punctuation = set(".,\n")
    while (
        new_chars := set(
            "".join(piece for piece in pieces if not punctuation.isdisjoint(piece))
        )
        - punctuation
        - {SPACE}
    ):
        punctuation |= new_chars
    char_classes[ord(SPACE)], char_classes[list(map(ord, punctuation))] = (
        _SPACE_KIND,
        _MARK_KIND,
    )
    return char_classes


class _Decoder:
    def __init__(self, model: PieceModel):
        proto = model.parsed()
        pieces = proto.pieces
        normalizer = proto.normalizer_spec
        self.size = len(pieces)
        self.unknown = next(
            piece_id
            for piece_id, piece in enumerate(pieces)
            if piece.type == piece.UNKNOWN
        )
        self.is_written = np.array([piece.type != piece.CONTROL for piece in pieces])
        # A text's first piece uses the second half of the table, which strips the leading space added by encoding.
        dummy_prefix = (
            SPACE
            if normalizer.add_dummy_prefix or normalizer.remove_extra_whitespaces
            else ""
        )
        unk_surface = proto.trainer_spec.unk_surface
        self.spellings = pa.array(
            [
                _decode_piece(piece, prefix, unk_surface)
                for prefix in ("", dummy_prefix)
                for piece in pieces
            ]
        )

    def __call__(self, rows: pa.Array) -> pa.Array:
        row_offsets = np.append(
            0, pc.list_value_length(rows).fill_null(0).to_numpy().cumsum()
        )
        ids = rows.flatten().fill_null(self.unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < self.size), ids, self.unknown).astype(
            np.int32
        )
        non_control_indices = np.append(self.is_written[ids].nonzero(), len(ids))
        first_indices = non_control_indices[
            non_control_indices.searchsorted(row_offsets[:-1])
        ]
        ids[first_indices[first_indices < row_offsets[1:]]] += self.size
        data, byte_offsets = flatten_bytes(self.spellings.take(ids))
        texts = [
            part.tobytes().decode(errors="replace")
            for part in np.split(data, byte_offsets[row_offsets[1:-1]])
        ]
        return pa.array(
            texts, pa.string(), mask=rows.is_null().to_numpy(zero_copy_only=False)
        )


def _pack_id(piece_id: int) -> bytes:
    """Pack an id as raw int32 bytes, so a text's ids can be concatenated with a single ``bytes.join``."""
    return np.int32(piece_id).tobytes()


def _decode_piece(piece, prefix_to_strip: str, unk_surface: str) -> bytes:
    if piece.type == piece.BYTE:
        return bytes([int(piece.piece.strip("<>"), 16)])
    if piece.type == piece.NORMAL:
        return piece.piece.removeprefix(prefix_to_strip).replace(SPACE, " ").encode()
    return unk_surface.encode() if piece.type == piece.UNKNOWN else b""
