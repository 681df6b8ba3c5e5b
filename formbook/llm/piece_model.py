"""SentencePiece model wrapper for vocabulary lookups and pre-tokenization into words."""

from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from formbook.llm.batches import lengths_to_offsets

SPACE = "▁"

# A private-use character that does not occur in any piece.
_SEPARATOR = "\U0010fffd"
_PAIR_SLOTS = 1 << 22


@dataclass(frozen=True)
class PieceModel:
    """A serialised SentencePiece model, small enough to ship with every task."""

    proto: bytes

    @classmethod
    def from_file(cls, path: str) -> "PieceModel":
        """Load a model from the driver's local filesystem."""
        return cls(Path(path).read_bytes())

    def processor(self) -> SentencePieceProcessor:
        """Create a processor for vocabulary lookups and text normalisation."""
        return SentencePieceProcessor(model_proto=self.proto)

    def ids(self) -> dict[str, int]:
        """Map each piece to its id, excluding control, unknown, unused and byte pieces."""
        model = self.processor()
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        return dict(zip(model.id_to_piece(ids), ids))

    def scores(self) -> dict[str, float]:
        """Map each piece in ``ids()`` to its score: a log-probability, or a negative rank for BPE."""
        model = self.processor()
        return {
            piece: model.get_score(piece_id) for piece, piece_id in self.ids().items()
        }

    def byte_ids(self) -> list[int]:
        """Return the byte-fallback id of each byte, or the unknown id if the model has none."""
        return self.processor().piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])

    def surfaces(self) -> list[bytes]:
        """Return the surface form of each id as UTF-8 bytes."""
        model = self.processor()

        def id_to_bytes(piece_id: int) -> bytes:
            if model.is_byte(piece_id):
                return bytes.fromhex(model.id_to_piece(piece_id)[3:5])
            if model.is_control(piece_id) or model.is_unknown(piece_id):
                return model.decode([piece_id]).encode()
            return model.id_to_piece(piece_id).replace(SPACE, " ").encode()

        return [id_to_bytes(piece_id) for piece_id in range(len(model))]


class WordSplitter:
    """Splits normalised text into words between characters that are never adjacent in any piece.

    Every segmentation has a boundary there, so a word's ids do not depend on its context. With typical
    vocabularies the splits fall before spaces and around punctuation, digits and ideographs.
    """

    def __init__(self, model: PieceModel):
        self._processor = model.processor()
        self._joined = np.zeros(_PAIR_SLOTS, bool)
        self._joined[_hash_char_pairs(_SEPARATOR.join(model.ids()))] = True

    def cut(self, texts: pa.Array) -> pa.Array:
        """Normalise each text and split it into a list of words."""
        normalised = [self._processor.normalize(text) for text in texts.to_pylist()]
        batch_text = "".join(normalised)
        text_offsets = lengths_to_offsets([len(text) for text in normalised])
        is_boundary = np.ones(len(batch_text) + 1, bool)
        is_boundary[1:-1] = ~self._joined[_hash_char_pairs(batch_text)]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        utf8 = batch_text.encode()
        char_byte_offsets = np.flatnonzero(
            np.frombuffer(utf8 + b" ", np.uint8) & 0xC0 != 0x80
        )
        offsets = pa.py_buffer(char_byte_offsets[boundaries].astype(np.int32))
        words = pa.StringArray.from_buffers(
            len(boundaries) - 1, offsets, pa.py_buffer(utf8)
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(boundaries, text_offsets), words
        )


def _hash_char_pairs(text: str) -> np.ndarray:
    """Hash each pair of adjacent characters. A collision only causes a missed split."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return (code_points[:-1] * 2053 + code_points[1:]) & (_PAIR_SLOTS - 1)
