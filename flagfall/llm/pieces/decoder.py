"""Decoding of token ids to text."""

import numpy as np

from flagfall.llm.pieces.model import (
    SPACE_MARK,
    TEXT_PIECE_TYPES,
    PieceType,
    PieceModel,
)

_INVALID_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}")


class Decoder:
    """Deterministic inverse transducer that maps each token id to its bytes and strips the dummy prefix space."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        converters = {
            **dict.fromkeys(
                TEXT_PIECE_TYPES, lambda text: text.replace(SPACE_MARK, " ").encode()
            ),
            PieceType.BYTE: lambda text: bytes([int(text[1:-1], 16)]),
            PieceType.UNKNOWN: lambda text: model.unknown_surface.encode(),
            PieceType.CONTROL: lambda text: b"",
        }
        self._surfaces = np.array(
            [converters[piece.kind](piece.text) for piece in model.pieces], object
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids, skipping control tokens and replacing each invalid UTF-8 byte with U+FFFD."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._surfaces):
            raise ValueError(
                f"the model has only the ids 0 to {len(self._surfaces) - 1}"
            )
        text_bytes = b"".join(self._surfaces[ids].tolist())[self._leading_spaces(ids) :]
        try:
            return text_bytes.decode()
        except UnicodeDecodeError:
            return text_bytes.decode(errors="surrogateescape").translate(_INVALID_BYTES)

    def _leading_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces to strip: the dummy prefix, or all that the normaliser would have removed."""
        if not (self._model.dummy_prefix or self._model.remove_extra_spaces):
            return 0
        num_spaces = 0
        for piece in map(self._model.pieces.__getitem__, ids):
            num_spaces += piece.kind in TEXT_PIECE_TYPES and piece.text.startswith(
                SPACE_MARK
            )
            if piece.kind != PieceType.CONTROL and not (
                self._model.remove_extra_spaces and piece.text == SPACE_MARK
            ):
                break
        return num_spaces
