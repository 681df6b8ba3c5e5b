"""Test that lattice encoding matches the SentencePiece library's token IDs and decoding restores the text."""

import random
import struct
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from formbook.llm import piece_encoding, piece_lattice
from formbook.llm.corpus import read_documents
from formbook.llm.merge_forest import merge_forest
from formbook.llm.piece_encoding import decode_ids, encode_documents
from formbook.llm.piece_model import PieceModel, WordSplitter
from formbook.llm.queries import PIECE_MODEL, sentencepiece_ids
from formbook.llm.tokens import tokenizer_file
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_documents

# Piece type enum values in a SentencePiece model file.
NORMAL, UNKNOWN, BYTE = 1, 2, 6


@pytest.fixture(scope="module")
def model():
    return PieceModel.from_file(tokenizer_file(PIECE_MODEL))


def make_unigram_model(scores: dict[str, float]) -> PieceModel:
    """Build a unigram model with the given pieces and byte fallback by encoding its protobuf fields."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    pieces = [
        encode_piece("<unk>", 0, UNKNOWN),
        *[encode_piece(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256)],
    ]
    pieces += [encode_piece(text, score, NORMAL) for text, score in scores.items()]
    byte_fallback = encode_field(2, b"\x98\x02\x01")
    return PieceModel(b"".join(pieces) + byte_fallback)


def assert_encoding_matches_library(docs_df, rows, model, **options):
    encode = model.processor().encode
    actual = encode_documents(docs_df, model, **options).collect()
    expected = Counter((row[0], tuple(encode(row[1] or ""))) for row in rows)
    assert Counter((row.doc_id, tuple(row.ids)) for row in actual) == expected


def test_edge_case_encoding_matches_library(odd_docs, no_docs, model):
    assert_encoding_matches_library(odd_docs, EDGE_CASE_DOCUMENTS, model)
    assert encode_documents(no_docs, model).collect() == []


def test_random_pieces_and_long_runs_match_library_across_blocks_and_batches(
    stored, model, monkeypatch
):
    rng = random.Random(0)
    pieces = [piece.replace("▁", " ") for piece in model.ids()]
    non_alpha_pieces = [piece for piece in pieces if not piece.strip().isalpha()] + [
        "\n",
        "\t",
        "🦊",
        "<s>",
    ] * 99
    texts = [
        "".join(rng.choices(source, k=12))
        for source in (pieces, non_alpha_pieces)
        for _ in range(200)
    ]
    texts += [
        f"a{unit * n}b{unit * n}"
        for unit in (" ", "-", "a", "ab", "語")
        for n in (3, 17, 40, 700)
    ]
    monkeypatch.setattr(piece_encoding, "_WAVE_BLOCKS", 3)
    assert_encoding_matches_library(
        stored(make_documents(texts)), make_documents(texts), model, block_bytes=4_000
    )


def test_unigram_model_selects_most_likely_segmentation(stored):
    rng = random.Random(1)
    pieces = {
        rng.choice(["", "▁"]) + "".join(rng.choices("abcd", k=i % 4 + 1))
        for i in range(99)
    }
    # Exclude pieces with repeated letters: reordering them within a run can produce tied scores.
    pieces = sorted(
        {piece for piece in pieces if len(set(piece)) == len(piece)} | set("▁abcd")
    )
    model = make_unigram_model({piece: rng.uniform(-9, -2) for piece in pieces})
    rows = make_documents(
        "".join(rng.choices("abcd é", [5, 5, 5, 5, 3, 1], k=30)) for _ in range(60)
    )
    assert_encoding_matches_library(stored(rows), rows, model)


def test_long_words_and_tied_merges_match_library(stored, model):
    rng = random.Random(2)
    texts = [
        "-" * 30_000,
        " " * 30_001 + "x",
        "".join(rng.choices("etaoinsr", k=30_000)),
        "\x00\x01𝒳",
    ]
    assert (
        max(
            map(
                len, WordSplitter(model).cut(pa.array(texts[2:3])).flatten().to_pylist()
            )
        )
        > 1_000
    )
    assert len({model.scores()["▁" * n] for n in (2, 3, 4)}) == 1
    assert_encoding_matches_library(
        stored(make_documents(texts)), make_documents(texts), model
    )


def test_tied_paths_prefer_longest_final_piece_across_chunks(stored, monkeypatch):
    monkeypatch.setattr(piece_lattice, "STRETCH", 5)
    model = make_unigram_model(
        {
            "▁": -0.5,
            "a": -1.5,
            "b": -1.5,
            "aa": -3.0,
            "ab": -2.5,
            "ba": -2.5,
            "aaa": -4.5,
        }
    )
    rng = random.Random(3)
    rows = make_documents(
        "".join(rng.choices("aab", k=length)) for length in range(1, 60)
    )
    assert_encoding_matches_library(stored(rows), rows, model)


def test_merge_forest_identifies_last_piece_of_every_prefix(model):
    merges = merge_forest(model.scores())
    encode = model.processor().encode_as_pieces
    rng = random.Random(4)
    pieces = list(merges)
    repetitive_pieces = [
        piece
        for piece in pieces
        if len(set(piece)) < len(piece) and len(set(piece)) < 3
    ]
    for source in [pieces, repetitive_pieces] * 1_500:
        text, node_ids = "▁" + "".join(rng.choices(rng.choices(source, k=3), k=6)), [0]
        for end in range(1, len(text) + 1):
            suffixes = [
                text[start:end] for start in range(end) if text[start:end] in merges
            ]
            last_piece = next(
                suffix
                for suffix in suffixes
                if node_ids[-merges[suffix].back] in merges[suffix].follows
            )
            node_ids.append(merges[last_piece].number)
            assert end == 1 or last_piece == encode(text[1:end])[-1]


def test_edge_case_encode_decode_round_trip(odd_docs, model):
    decoded_df = encode_documents(odd_docs, model).select(
        "doc_id", decode_ids(F.col("ids"), model)
    )
    assert Counter(decoded_df.collect()) == Counter(
        (row[0], row[1] or "") for row in EDGE_CASE_DOCUMENTS
    )


def test_decoding_skips_invalid_and_control_ids_and_replaces_malformed_utf8(
    table, model
):
    hello_ids = model.processor().encode("Hello 🦊")
    lead_byte_id = model.byte_ids()[0xC3]
    ids_df = table(
        "ids array<int>",
        [(None,), ([],), ([1, *hello_ids, None, -1, 10**6, 2],), ([lead_byte_id],)],
    )
    decoded = ids_df.select(decode_ids(F.col("ids"), model)).collect()
    assert [text for (text,) in decoded] == ["", "", "Hello 🦊", "�"]


def test_splits_words_at_boundaries_no_piece_spans(model):
    texts = pa.array(["to be, 42 語語", ""])
    assert WordSplitter(model).cut(texts).to_pylist()[0][:3] == ["▁to", "▁be", ","]
    phrase_splitter = WordSplitter(make_unigram_model({"▁to▁be": -1.5}))
    assert phrase_splitter.cut(texts).to_pylist() == [["▁to▁be", *",▁42▁語語"], []]


def test_sample_data_encoding_matches_library_and_round_trips(spark, small_data, model):
    encode = model.processor().encode
    docs = read_documents(spark, small_data).collect()
    rows = sentencepiece_ids(spark, small_data).collect()
    assert {row.doc_id: row.ids for row in rows} == {
        row.doc_id: encode(row.text or "") for row in docs
    }
    assert all(row.round_trip and row.n_pieces == len(row.ids) for row in rows)
