"""Tokenize documents and split them into pieces that fit in a training sequence."""

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from formbook.llm.batches import bounded_slices
from formbook.llm.expressions import valid_utf8_text
from formbook.llm.text_encoder import make_text_encoder

SEQUENCE_TOKENS = 4096

PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids_crc32": pa.int64(),
        "ids": pa.binary(),
    }
)

_BATCH_BYTES = 32 << 20


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def ids_crc32(ids: np.ndarray) -> int:
    """Compute the CRC-32 of token ids encoded as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4"))


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition, end-of-document id, and token id dtype."""

    definition: str
    end_id: int
    id_type: str

    @classmethod
    def from_file(cls, path: str, end_id: int) -> "Vocabulary":
        """Load a tokenizer file on the driver; executors receive the definition with their tasks."""
        definition = Path(path).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(definition, end_id, "<u2" if max_id < 1 << 16 else "<u4")


def token_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    with_ids: bool = True,
) -> DataFrame:
    """Encode each ``text`` in full, append the end-of-document id, and split if longer than ``capacity``.

    Each row has the ``doc_id``, the ``piece`` index, its ``start`` token offset in the document, its
    ``length`` and ``ids_crc32``, and, if ``with_ids`` is set, its ``ids`` packed as ``vocabulary.id_type``.
    A null or empty text yields only the end-of-document id. A null ``doc_id`` stays null, duplicate rows
    each produce their own pieces, and other columns are ignored.
    """
    schema = (
        PIECES_SCHEMA
        if with_ids
        else PIECES_SCHEMA.remove(PIECES_SCHEMA.get_field_index("ids"))
    )

    def split_document(doc_id: int | None, encoded: pa.ListScalar) -> Iterator[dict]:
        ids = np.append(encoded.values.to_numpy(), vocabulary.end_id).astype(
            vocabulary.id_type
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_ids = ids[start : start + capacity]
            values = (
                doc_id,
                piece_index,
                start,
                len(piece_ids),
                ids_crc32(piece_ids),
                piece_ids.tobytes(),
            )
            yield dict(zip(schema.names, values))

    def encode_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = make_text_encoder(vocabulary.definition)
        for batch in batches:
            for rows in bounded_slices(pc.binary_length(batch["text"]), _BATCH_BYTES):
                doc_ids = iter(batch["doc_id"][rows].to_pylist())
                for chunk in encode(batch["text"][rows]):
                    pieces = [
                        piece
                        for encoded in chunk
                        for piece in split_document(next(doc_ids), encoded)
                    ]
                    yield pa.RecordBatch.from_pylist(pieces, schema)

    texts = docs.select(F.col("doc_id").cast("long"), valid_utf8_text().alias("text"))
    return texts.mapInArrow(encode_pieces, from_arrow_schema(schema))
