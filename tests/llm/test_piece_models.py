"""Test that encoding and decoding match SentencePiece for every supported model type."""

import random
import struct
from operator import ne

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from starlex.llm import piece_model
from starlex.llm.piece_model import BPE, UNIGRAM, PieceModel
from starlex.llm.piece_normaliser import Normaliser
from starlex.llm.piece_transducer import (
    PieceDecoder,
    PieceTransducer,
    decode_pieces,
    encode_pieces,
)
from tests.llm.corpus import EDGE_CASE_ROWS, create_edge_case_documents
from tests.support import assert_same_rows

USER_PIECES = ["<m>", "<m>>", "Ｂ!", "cc", "▁#"]
FRAGMENTS = [
    *"a b c ab é e A Ａ Ｂ ! # ﬁ ½ ¨ ㍿ ｶ ﾞ 中 😀 𝐚 ▁ <m> < > <s>".split(),
    *"   \n\t\x00\x01\xa0\u0301\u0323\u1100\u1161\u200b\u3000",
]


def encode_varint(value):
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + encode_varint(value >> 7)
    )


def encode_field(field_number, value):
    if isinstance(value, bytes):
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return encode_varint(field_number << 3) + encode_varint(value)


def write_model(
    model_dir,
    model_type=UNIGRAM,
    rule_name="nmt_nfkc",
    byte_fallback=False,
    remove_extra_whitespaces=True,
    more=b"",
):
    """Write a model file with synthetic pieces and scores, and return its path."""
    rng, vocab = random.Random(1), list("▁abcéfi1")
    while len(vocab) < 80:
        merged = "".join(rng.choices(vocab, k=2))
        if len(merged) <= 4 and merged not in vocab + USER_PIECES:
            vocab.append(merged)
    pieces = [
        ("<unk>", 0.0, piece_model.UNKNOWN),
        ("<s>", 0.0, piece_model.CONTROL),
        *((text, 0.0, piece_model.USER_DEFINED) for text in USER_PIECES),
        *(
            (f"<0x{byte:02X}>", 0.0, piece_model.BYTE)
            for byte in range(256 * byte_fallback)
        ),
        *((text, -rng.uniform(1, 9), piece_model.NORMAL) for text in vocab),
    ]
    path = model_dir / "made_up.model"
    path.write_bytes(
        b"".join(
            encode_field(
                1, encode_field(1, t.encode()) + encode_field(2, s) + encode_field(3, k)
            )
            for t, s, k in pieces
        )
        + encode_field(2, encode_field(3, model_type) + encode_field(35, byte_fallback))
        + SentencePieceNormalizer(rule_name=rule_name).serialized_model_proto()
        + encode_field(
            3,
            encode_field(3, True)
            + encode_field(4, remove_extra_whitespaces)
            + encode_field(5, True),
        )
        + more
    )
    return str(path)


@pytest.mark.parametrize("kind", [UNIGRAM, BPE])
@pytest.mark.parametrize(
    ("rules", "fallback", "squeeze"),
    [
        ("nmt_nfkc", False, True),
        ("nmt_nfkc_cf", True, False),
        ("identity", False, False),
    ],
)
def test_encoding_and_decoding_match_sentencepiece(
    tmp_path, kind, rules, fallback, squeeze
):
    path = write_model(tmp_path, kind, rules, fallback, squeeze)
    rng = random.Random(2)
    model = PieceModel.read(path)
    reference = SentencePieceProcessor(model_file=path)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(10))) for _ in range(5000)]
    token_ids = PieceTransducer(model).encode(pa.array(texts))
    mismatches = [
        pair
        for pair in zip(token_ids.to_pylist(), reference.encode(texts))
        if ne(*pair)
    ]
    # Permutations of the same pieces score equally; in SentencePiece, rounding breaks the tie.
    assert all(
        kind == UNIGRAM and sorted(actual) == sorted(expected)
        for actual, expected in mismatches
    )
    assert len(mismatches) <= len(texts) // 1000
    assert PieceDecoder(model).decode(token_ids).to_pylist() == reference.decode(
        token_ids.to_pylist()
    )


def test_normalisation_matches_sentencepiece_for_all_rules_and_characters(tmp_path):
    path = write_model(tmp_path)
    model = PieceModel.read(path)
    reference = SentencePieceProcessor(model_file=path)
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x30000)])
    texts = [f"a {source}b" for source in [*model.rewrites, *characters]]
    normalised = Normaliser(model)(pa.array(texts)).to_pylist()
    assert [
        text
        for text, actual in zip(texts, normalised)
        if actual != reference.normalize(text)
    ] == []


def test_edge_case_rows_match_sentencepiece_with_normalisation_on_executors(
    spark, tmp_path
):
    path = write_model(tmp_path)
    reference = SentencePieceProcessor(model_file=path)
    result = decode_pieces(encode_pieces(create_edge_case_documents(spark), path), path)
    expected_ids = [reference.encode(row[1] or "") for row in EDGE_CASE_ROWS]
    assert_same_rows(
        result.select("decoded", "ids").collect(),
        [(reference.decode(ids), ids) for ids in expected_ids],
    )


def test_rejects_unsupported_whitespace_suffix_model(tmp_path):
    with pytest.raises(ValueError, match="spaces as suffixes"):
        PieceModel.read(
            write_model(tmp_path, more=encode_field(2, encode_field(24, True)))
        )
