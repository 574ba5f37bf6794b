"""Lookup tables for the vocabulary of a SentencePiece BPE model."""

from __future__ import annotations

import os
import sys
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

NO_PIECE = -1
SPACE_MARK = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"


def load_model(path: str | Path | None = None) -> SentencePieceProcessor:
    """Load a SentencePiece model from ``path``, which defaults to ``$TOKENIZER_DIR/piece_bpe_32k.model``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise RuntimeError(
                f"give the path of a model, or set TOKENIZER_DIR to the folder of {DEFAULT_MODEL}"
            )
        path = Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL
    return SentencePieceProcessor(model_file=str(path))


def text_piece_ids(processor: SentencePieceProcessor) -> dict[str, int]:
    """Map piece text to piece id, excluding control, unknown, byte and unused pieces."""
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    ids = (
        piece_id
        for piece_id in range(len(processor))
        if not any(check(piece_id) for check in special_checks)
    )
    return {
        processor.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
        for piece_id in ids
    }


class PieceModel:
    """BPE lookup tables whose size depends only on the vocabulary. Requires a lossless BPE model."""

    def __init__(self, path: str | Path | None = None) -> None:
        processor = load_model(path)
        self.byte_pieces = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        probe = " A  ﬁ\t\U0010fffd "
        if processor.decode(processor.encode(probe)) != probe:
            raise ValueError(
                "the model must have byte fallback and must not normalise text"
            )
        self.prefix = " " if processor.normalize("a").startswith(SPACE_MARK) else ""

        pieces = text_piece_ids(processor)
        ranks = np.unique(
            [-processor.get_score(i) for i in range(len(processor))],
            return_inverse=True,
        )[1]
        # ``ranks`` and ``_pair_pieces`` each end with a sentinel, returned when indexing with NO_PIECE (-1).
        self.ranks = np.append(ranks, len(ranks)).astype(np.int32)
        self.pairs = {
            (pieces[text[:split]], pieces[text[split:]]): piece_id
            for text, piece_id in pieces.items()
            for split in range(1, len(text))
            if text[:split] in pieces and text[split:] in pieces
        }
        self._pair_index = pd.Index(
            [left * len(self.ranks) + right for left, right in self.pairs]
        )
        self._pair_pieces = np.array([*self.pairs.values(), NO_PIECE], np.int32)
        self._index_characters(pieces)

        id_to_bytes = {piece_id: text.encode() for text, piece_id in pieces.items()}
        id_to_bytes |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self.byte_pieces.tolist())
        }
        self._unknown = processor.unk_id()
        id_to_bytes[self._unknown] = "�".encode()
        self._spellings = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in range(len(processor))]
        )

    def _index_characters(self, pieces: dict[str, int]) -> None:
        """Assign 1-based ids to the characters of multi-character pieces and build the character-pair tables."""
        alphabet = sorted(
            {character for text in pieces if len(text) > 1 for character in text}
        )
        char_ids = {
            character: char_id
            for char_id, character in enumerate(alphabet, 1)
            if character in pieces
        }
        self._letters = np.zeros(sys.maxunicode + 1, np.int32)
        self._letters[[ord(character) for character in char_ids]] = list(
            char_ids.values()
        )
        self.character_pieces = np.full(sys.maxunicode + 1, NO_PIECE, np.int32)
        self._joinable = np.zeros((len(alphabet) + 1,) * 2, bool)
        self._two_letter_pieces = np.full(self._joinable.shape, NO_PIECE, np.int32)
        for text, piece_id in pieces.items():
            if len(text) == 1:
                self.character_pieces[ord(text)] = piece_id
            elif all(character in char_ids for character in text):
                for first, second in pairwise(text):
                    self._joinable[char_ids[first], char_ids[second]] = True
                if len(text) == 2:
                    self._two_letter_pieces[char_ids[text[0]], char_ids[text[1]]] = (
                        piece_id
                    )

    def adjacent(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece id of each adjacent character pair, and whether the pair occurs in any piece."""
        char_ids = self._letters.take(codes)
        pair_indices = char_ids[:-1] * len(self._joinable) + char_ids[1:]
        return self._two_letter_pieces.take(pair_indices), self._joinable.take(
            pair_indices
        )

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each pair of pieces, or ``NO_PIECE`` if they cannot be merged."""
        return self._pair_pieces[
            self._pair_index.get_indexer(
                left.astype(np.int64) * len(self.ranks) + right
            )
        ]

    def decode(self, ids: pa.ListArray) -> list[str | None]:
        """Decode each list of token ids to text."""
        flat_ids = ids.values.fill_null(self._unknown).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._spellings)), flat_ids, self._unknown
        )
        utf8_bytes = pc.binary_join(
            pa.ListArray.from_arrays(ids.offsets, self._spellings.take(valid_ids)), b""
        )
        return [
            (
                content.decode(errors="replace").removeprefix(self.prefix)
                if is_valid
                else None
            )
            for content, is_valid in zip(
                utf8_bytes.to_pylist(), ids.is_valid().to_pylist(), strict=True
            )
        ]
