import random
import struct

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st

from tarmac.llm import unigram
from tarmac.llm.double_array import DoubleArrayTrie
from tarmac.llm.queries import encoded_documents
from tarmac.llm.slabs import to_code_points
from tests.llm.corpus import (
    documents,
    keeps_extra_columns,
    random_text,
    table,
    no_deadline,
)


@pytest.fixture(scope="module")
def model():
    return unigram.load_model()


def unigram_file(pieces: dict[str, float]) -> bytes:
    """Serialize a synthetic SentencePiece unigram model with byte fallback and no normalization."""

    def encode_message(field_number, body):
        return bytes([field_number << 3 | 2, len(body)]) + body

    def encode_piece(text, score, piece_type):
        return encode_message(
            1,
            encode_message(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    special_pieces = [
        encode_piece("<unk>", 0, 2),
        encode_piece("<s>", 0, 3),
        *(encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    options = [
        encode_message(2, b"\x18\x01\x98\x02\x01"),
        encode_message(3, encode_message(1, b"identity") + b"\x18\x01\x20\x00"),
    ]
    return b"".join(
        [
            *special_pieces,
            *(encode_piece(text, score, 1) for text, score in pieces.items()),
            *options,
        ]
    )


@no_deadline
@given(
    st.sets(st.text("abé😀", min_size=1, max_size=4), max_size=30),
    st.text("abcé😀", max_size=30),
)
def test_trie_finds_every_key_at_every_position(keys, text):
    key_ids = {key: key_id for key_id, key in enumerate(keys)}
    code_points, _ = to_code_points(pa.array([text]))
    matches = DoubleArrayTrie.of(key_ids).matches(
        code_points, np.full(len(text), len(text))
    )
    actual = {
        (pos, key_id)
        for starts, ids in matches
        for pos, key_id in zip(starts.tolist(), ids.tolist())
    }
    assert actual == {
        (pos, key_ids[key])
        for key in keys
        for pos in range(len(text))
        if text.startswith(key, pos)
    }


@pytest.mark.parametrize(
    "alphabet", ["abcé", "abcé▁"], ids=["within words", "across words"]
)
def test_token_ids_match_sentencepiece(tmp_path, alphabet):
    rng = random.Random(4)
    texts = (
        rng.choice(["", "▁", "▁▁"])
        + "".join(rng.choices(alphabet, k=rng.randint(1, 4)))
        for _ in range(150)
    )
    # Multiples of 0.25 sum without rounding error, so both tokenizers must break the many ties identically.
    pieces = {text: -rng.randint(4, 40) / 4 for text in [*texts, "▁"] if text != "c"}
    (path := tmp_path / "unigram.model").write_bytes(unigram_file(pieces))
    samples = [
        "".join(rng.choices("aabbccéé  x😀\n", k=rng.randint(0, 80)))
        for _ in range(1000)
    ]
    expected = sentencepiece.SentencePieceProcessor(model_file=str(path)).encode(
        samples, num_threads=1
    )
    assert (
        unigram.load_model(str(path)).encode(pa.array(samples)).to_pylist() == expected
    )


@no_deadline
@given(st.lists(st.none() | st.text() | st.text("▁ \n\x00<s>unk"), min_size=1))
def test_encode_decode_round_trip(model, texts):
    assert model.decode(model.encode(pa.array(texts, pa.string()))).to_pylist() == texts


def test_edge_case_rows(spark, model):
    texts = [
        None,
        "",
        " ",
        "  lead and trail ",
        "a" * 20_000,
        random_text(random.Random(0), 1_000_000),
        "same",
        "same",
    ]
    encoded = unigram.encode_documents(
        documents(spark, [(None, text) for text in texts]), model
    )
    rows = (
        unigram.decode_documents(encoded, model, output="decoded")
        .drop("token_ids")
        .collect()
    )
    assert len(rows) == len(texts) and keeps_extra_columns(rows)
    assert all(row.decoded == row.text for row in rows)
    assert unigram.encode_documents(documents(spark, []), model).collect() == []


def test_decodes_special_and_invalid_token_ids(spark, model):
    hello_ids = model.encode(pa.array(["Hello"]))[0].as_py()
    invalid_byte_id = int(model.byte_ids[0xFF])
    rows = [
        ([1, *hello_ids, 2], "Hello"),
        ([*hello_ids, invalid_byte_id], "Hello�"),
        ([*hello_ids, None, -5], "Hello ⁇  ⁇ "),
    ]
    decoded = unigram.decode_documents(
        table(spark, rows, "token_ids array<int>, expected string"), model
    )
    assert all(row.text == row.expected for row in decoded.collect())


def test_query_encodes_each_text_once(spark, small_data_dir, capsys):
    encoded_documents(spark, small_data_dir).explain()
    assert capsys.readouterr().out.count("makeValid") == 1


def test_query_round_trips_every_document(spark, data_dir):
    assert [
        tuple(row)
        for row in encoded_documents(spark, data_dir)
        .groupBy("round_trip")
        .count()
        .collect()
    ] == [(True, spark.read.parquet(f"{data_dir}/documents.parquet").count())]
