"""Test that batch encoding and hashing of unseen words match processing them individually."""

import json
import random
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from starlex.llm.byte_pairs import BytePairEncoder
from starlex.llm.characters import WordHasher
from starlex.llm.queries import BYTE_PAIR_FILE
from starlex.llm.subwords import resolve_tokenizer_path


def assert_token_ids_match_library(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_short_unseen_words_are_batch_encoded(monkeypatch):
    unbatched_units = []
    original_encode = BytePairEncoder._encode_unit
    monkeypatch.setattr(
        BytePairEncoder,
        "_encode_unit",
        lambda *args: unbatched_units.append(args[1]) or original_encode(*args),
    )
    # Synthetic words. Small alphabets produce runs in which identical BPE merges overlap.
    rng = random.Random(4)
    alphabets = ["a", "ab", "etaoinshr", "01", ".-=", "éßя中", "😀\0", " \n"]
    texts = [
        " ".join(
            "".join(rng.choices(alphabet, k=rng.randint(1, 40))) for _ in range(30)
        )
        for alphabet in alphabets * 20
    ]
    encoder = BytePairEncoder(resolve_tokenizer_path(BYTE_PAIR_FILE))
    assert_token_ids_match_library(encoder, [*texts, "", "a<|endoftext|>b"])
    assert (
        min(len(unit) for unit in unbatched_units if unit not in encoder.specials) == 33
    )


@pytest.mark.parametrize(
    "marked", [False, True], ids=["missing byte", "marked word ends"]
)
def test_nonstandard_models_match_library_token_ids(tmp_path, marked):
    config = json.loads(Path(resolve_tokenizer_path(BYTE_PAIR_FILE)).read_bytes())
    if marked:
        config["model"]["end_of_word_suffix"] = "s"
    else:
        config["model"]["vocab"]["<unused>"] = config["model"]["vocab"].pop("ā")
    (tmp_path / "model.json").write_text(json.dumps(config))
    assert_token_ids_match_library(
        BytePairEncoder(str(tmp_path / "model.json")), ["one \x01 two!\x01?"]
    )


def test_hashing_bounds_memory_and_is_invariant_to_case_and_batching():
    texts = [
        "Straße ΣΟΦΊΑ İstanbul",
        "",
        "𐐀𐐁 中文 😀 Ⱥb",
        "Extraordinarily LENGTHY words " * 50,
    ]
    unbatched_hashes = [
        WordHasher()(pc.utf8_lower(pa.array([text]))).hashes for text in texts
    ]
    batch = pa.array(texts * 3000)
    tracemalloc.start()
    try:
        words = WordHasher()(batch)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.array_equal(words.hashes, np.concatenate(unbatched_hashes * 3000))
    assert np.diff(words.bounds).tolist() == [3, 0, 3, 150] * 3000
    assert peak_bytes < 5 * batch.nbytes
    assert WordHasher()(batch[:0]).bounds.tolist() == [0]
