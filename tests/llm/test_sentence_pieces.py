"""Test token IDs, decoded text and offsets against the SentencePiece library."""

from hashlib import sha256
from pathlib import Path
from random import Random

import numpy as np
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from aerostrata.llm import queries
from aerostrata.llm.sentence_pieces import Codec, decode, encode
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    write_corpus,
    make_documents_df,
    generate_text,
    tokenizer_file,
)
from tests.support import to_multiset

# Characters that normalisation composes, expands, drops, maps to spaces or leaves unchanged.
FRAGMENTS = [
    *"    \n\t\x00\x01\u00a0\u200b\u3000▁ﬁ㍿Ａ①😀\U000e0001\ufffd´é1",
    *[
        "e\u0301",
        "a\u0323\u0302",
        "ｶﾞ",
        "\u1112\u1161\u11ab",
        "the",
        "word",
        "<s>",
        "<0x41>",
    ],
]


def generate_fuzz_texts(count: int) -> list[str]:
    rng = Random(count)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(20))) for _ in range(count)]


def encode_protobuf_field(field_number: int, payload: bytes) -> bytes:
    """Encode a protobuf field that can be appended to a model to override or extend it."""
    length_varint = [len(payload) >> shift & 0x7F | 0x80 for shift in (0, 7, 14)]
    return bytes([field_number << 3 | 2, *length_varint, 0]) + payload


@pytest.fixture(scope="module")
def model_file() -> str:
    return tokenizer_file("piece_bpe_32k.model")


@pytest.mark.parametrize(
    "variant", ["plain", "mapped", "trimmed", "symbols", "unknown"]
)
def test_ids_and_spans_match_reference(model_file, variant):
    normalizer_spec = SentencePieceNormalizer(
        rule_name="nmt_nfkc"
    ).serialized_normalizer_spec()
    normalizer_field = encode_protobuf_field(
        3, normalizer_spec + bytes.fromhex("1801 2000 2801")
    )
    overrides = {
        "plain": b"",
        "mapped": normalizer_field,
        "trimmed": normalizer_field + encode_protobuf_field(3, bytes.fromhex("2001")),
        "symbols": normalizer_field
        + encode_protobuf_field(
            1, encode_protobuf_field(1, "Ａ①".encode()) + bytes.fromhex("1804")
        ),
    }
    if variant == "unknown":
        piece_types = {
            "<unk>": 2,
            "<s>": 3,
            "</s>": 3,
            **dict.fromkeys([*"▁thewor", "th", "▁th"], 1),
        }
        pieces = (
            encode_protobuf_field(
                1,
                encode_protobuf_field(1, text.encode())
                + bytes([24, piece_types[text]]),
            )
            for text in piece_types
        )
        model = b"".join(pieces) + encode_protobuf_field(2, bytes.fromhex("1802"))
    else:
        model = Path(model_file).read_bytes() + overrides[variant]
    reference = SentencePieceProcessor(model_proto=model)
    codec = Codec(model)
    for texts in (generate_fuzz_texts(700), generate_fuzz_texts(800), [""]):
        encoded_columns = codec.encode([text.encode() for text in texts]).values()
        for text, ids, starts, ends in zip(
            texts, *(column.to_pylist() for column in encoded_columns)
        ):
            expected = reference.encode_as_offset_mapping(text.encode())
            assert np.frombuffer(ids, "<u4").tolist() == [1, *expected["ids"], 2]
            assert list(zip(starts, ends))[1:-1] == expected["offsets"]


def test_corpus_digests_match_reference(spark, tmp_path, model_file):
    reference = SentencePieceProcessor(model_file=model_file)
    expected = []
    rows = [
        *enumerate(generate_fuzz_texts(100)),
        (500, generate_text(Random(0), 60_000, "cc")),
        *EDGE_CASE_ROWS,
    ]
    for doc_id, text, *_ in rows:
        ids = reference.encode(text or "", add_bos=True, add_eos=True)
        buffers = np.array(ids, "<u4"), reference.decode(ids).encode()
        digests = (sha256(buffer).hexdigest() for buffer in buffers)
        expected.append((doc_id, len(ids), *digests, len((text or "").encode())))
    corpus_dir = write_corpus(tmp_path, "documents", make_documents_df(rows))
    assert to_multiset(
        queries.sentencepiece_round_trip(spark, corpus_dir)
    ) == to_multiset(expected)


def test_encode_decode_round_trip(model_file):
    rows = [(1, "  two  spaces\nand 😀"), (None, ""), (2, "Ünïcödé")]
    assert to_multiset(
        decode(encode(make_documents_df(rows), model_file), model_file)
    ) == to_multiset(rows)
    assert decode(encode(make_documents_df([]), model_file), model_file).isEmpty()
