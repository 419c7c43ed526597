"""Test BPE, prefix token counts and the SentencePiece transducer against reference libraries."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starlex.llm import prefix_counts, subwords
from starlex.llm.batches import to_lists
from starlex.llm.byte_pairs import BytePairEncoder
from starlex.llm.piece_model import PieceModel
from starlex.llm.piece_transducer import (
    PieceDecoder,
    PieceTransducer,
    decode_pieces,
    encode_pieces,
)
from starlex.llm.queries import (
    BYTE_PAIR_FILE,
    PIECE_FILE,
    sentence_pieces,
    token_counts,
)
from starlex.llm.subwords import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_numbered_documents,
    create_edge_case_documents,
)
from tests.support import assert_same_rows, create_dataframe, read_rows

FRAGMENTS = [
    *"' s re 'll 'v e the ing é 1 20 ! == <|endoftext|> <| 😀 ▁ 中 ² <s> <0x41>".split(),
    *" " * 4,
    *"\n\t\r\x00\x1c\x85\xa0 ",
    " " * 17,
]
# Protobuf fields appended to a model file to override its type or whitespace normalisation.
AS_UNIGRAM = b"\x12\x02\x18\x01"
SQUEEZING = b"\x1a\x02\x20\x01"
NO_PREFIX = b"\x1a\x02\x18\x00"


def generate_edge_case_texts(count):
    rng = random.Random(3)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(9))) for _ in range(count)]


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_PAIR_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def library_pieces():
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_FILE))


def test_bpe_ids_match_reference_when_cache_overflows(library_ids, monkeypatch):
    monkeypatch.setattr(subwords, "_MEMO_BYTES", 500)
    encoder = BytePairEncoder(resolve_tokenizer_path(BYTE_PAIR_FILE))
    texts = generate_edge_case_texts(3000)
    for batch in (texts[:1000], [""], texts[1000:]):
        assert to_lists(*encoder.encode(pa.array(batch))).to_pylist() == [
            *map(library_ids, batch)
        ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairEncoder(resolve_tokenizer_path("word_bpe_49k.json"))


def test_prefix_counts_match_encoding_each_prefix(library_ids, monkeypatch):
    monkeypatch.setattr(subwords, "_MEMO_PAIRS", 500)
    texts = generate_edge_case_texts(1500)
    counts = prefix_counts.PrefixCounter(resolve_tokenizer_path(BYTE_PAIR_FILE)).count(
        pa.array(texts)
    )
    expected = [
        [len(library_ids(text[: n + 1])) for n in range(len(text))] for text in texts
    ]
    assert counts.to_pylist() == expected


def test_truncation_and_prefix_token_count_match_reference(spark, library_ids):
    texts = [
        "international understanding of it",
        "",
        "😀😀😀",
        *generate_edge_case_texts(30),
    ]
    counts_df = prefix_counts.with_prefix_counts(
        create_numbered_documents(spark, texts), resolve_tokenizer_path(BYTE_PAIR_FILE)
    )
    result = counts_df.select(
        "text", prefix_counts.truncate_to_tokens(2), prefix_counts.prefix_token_count(9)
    )

    def truncate(text):
        return max(
            text[:n] for n in range(len(text) + 1) if len(library_ids(text[:n])) <= 2
        )

    assert_same_rows(
        result.collect(), [(t, truncate(t), len(library_ids(t[:9]))) for t in texts]
    )


def test_sample_document_token_counts_match_reference(spark, sample_dir, library_ids):
    sizes = [
        (row["doc_id"], len(row["text"].encode()), len(library_ids(row["text"])))
        for row in read_rows(sample_dir, "documents")
    ]
    actual = token_counts(spark, sample_dir).drop("chars_within_limit").collect()
    assert_same_rows(actual, [(*size, size[2] > 1024) for size in sizes])


def test_edge_case_token_counts_match_reference(spark, library_ids):
    def count_tokens(docs):
        counts_df = prefix_counts.with_prefix_counts(
            docs, resolve_tokenizer_path(BYTE_PAIR_FILE)
        )
        return counts_df.select("doc_id", prefix_counts.total_token_count()).collect()

    assert_same_rows(
        count_tokens(create_edge_case_documents(spark)),
        [(r[0], len(library_ids(r[1]))) for r in EDGE_CASE_ROWS],
    )
    assert count_tokens(documents(spark, [])) == []


@pytest.mark.parametrize("change", [b"", SQUEEZING, NO_PREFIX])
def test_transducer_encoding_and_decoding_match_sentencepiece(tmp_path, change):
    path = tmp_path / "changed.model"
    path.write_bytes(Path(resolve_tokenizer_path(PIECE_FILE)).read_bytes() + change)
    model = PieceModel.read(path)
    reference = SentencePieceProcessor(model_file=str(path))
    texts = generate_edge_case_texts(3000)
    rng = random.Random(4)
    token_ids = PieceTransducer(model).encode(pa.array(texts)).to_pylist()
    assert token_ids == reference.encode(texts)
    # Add sequences of mostly control, byte and whitespace pieces that no encoder would produce.
    token_ids += [
        rng.choices([0, 1, 2, 35, 172, 198, 229, 259, 272, 28705], k=4)
        for _ in range(2000)
    ]
    assert PieceDecoder(model).decode(pa.array(token_ids)).to_pylist() == [
        *map(reference.decode, token_ids)
    ]


def test_unigram_model_selects_highest_scoring_segmentation(tmp_path):
    path = tmp_path / "unigram.model"
    path.write_bytes(
        Path(resolve_tokenizer_path(PIECE_FILE)).read_bytes() + AS_UNIGRAM + NO_PREFIX
    )
    model = PieceModel.read(path)
    scores = {piece.text: piece.score for piece in model.pieces}

    def get_best_score(text):
        prefixes = [text[: n + 1] for n in range(len(text)) if text[: n + 1] in scores]
        return max(
            (
                scores[prefix] + get_best_score(text[len(prefix) :])
                for prefix in prefixes
            ),
            default=0,
        )

    words = ["understand", "thereafter", "ñañú", "aaaaaaa"]
    for word, token_ids in zip(
        words, PieceTransducer(model).encode(pa.array(words)).to_pylist()
    ):
        assert "".join(model.pieces[token_id].text for token_id in token_ids) == word
        assert sum(
            model.pieces[token_id].score for token_id in token_ids
        ) == get_best_score(word)


def test_sample_document_encoding_matches_sentencepiece(
    spark, sample_dir, library_pieces
):
    rows = read_rows(sample_dir, "documents")
    expected = [
        (row["doc_id"], library_pieces.encode(row["text"]), True) for row in rows
    ]
    assert_same_rows(
        sentence_pieces(spark, sample_dir).drop("n_pieces").collect(), expected
    )


def test_edge_case_rows_round_trip(spark, library_pieces):
    path = resolve_tokenizer_path(PIECE_FILE)

    def round_trip(docs):
        return (
            decode_pieces(encode_pieces(docs, path), path)
            .select("decoded", "ids")
            .collect()
        )

    expected = [
        (row[1] or "", library_pieces.encode(row[1] or "")) for row in EDGE_CASE_ROWS
    ]
    assert_same_rows(round_trip(create_edge_case_documents(spark)), expected)
    assert round_trip(documents(spark, [])) == []


def test_null_and_out_of_range_ids_decode_as_unknown(spark):
    ids_df = create_dataframe(
        spark, "ids array<int>", [(None,), ([None],), ([-1, 99_999],)]
    )
    decoded = decode_pieces(ids_df, resolve_tokenizer_path(PIECE_FILE)).collect()
    assert sorted(row.decoded for row in decoded) == ["", " ⁇ ", " ⁇  ⁇ "]
