"""SentencePiece encoding and decoding, with token offsets into the original text.

Text is normalised here so that the source offset of every byte can be tracked. The library only
segments the normalised words, and piece boundaries are mapped back through that alignment.
"""

from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from aerostrata.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    split_batches_by_bytes,
)
from aerostrata.llm.normalizer import SPACE_MARK, Normalizer
from aerostrata.llm.tables import sanitized_text
from aerostrata.llm.word_cache import WordCache

_SLICE_BYTES = 2**21
_ENCODED_SCHEMA = "doc_id long, ids binary, starts array<int>, ends array<int>"

# Field numbers and enum values from the model file's protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE = 1, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP, _DUMMY_PREFIX, _TRIM_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_BPE_MODEL, _USER_DEFINED_PIECE, _BYTE_PIECE = 2, 4, 6
# Append to a model to override its normaliser: no character map, dummy prefix or trimming.
_NO_NORMALISATION = bytes.fromhex("1a06 1200 1800 2000")


def encode(
    docs: DataFrame, model_file: str, *, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `ids` (with BOS and EOS), `starts` and `ends`.

    `ids` are packed as little-endian unsigned 32-bit integers. Spans are UTF-8 byte offsets in the
    original text, end exclusive. BOS and EOS have empty spans. If one character produces several
    pieces, the last piece gets its span. `with_decoded` adds the decoded text as `decoded` in the
    same pass.

    Null or empty text produces only BOS and EOS. Null and duplicate document ids pass through,
    and empty input returns an empty result.
    """

    def encode_batch(codec: Codec, batch: pa.RecordBatch) -> dict[str, pa.Array]:
        columns = codec.encode(batch["text"].to_pylist())
        return (
            columns | {"decoded": codec.decode(columns["ids"])}
            if with_decoded
            else columns
        )

    texts = docs.select("doc_id", sanitized_text().cast("binary").alias("text"))
    return _mapped(
        texts,
        model_file,
        encode_batch,
        _ENCODED_SCHEMA + ", decoded string" * with_decoded,
    )


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's packed `ids`, returning `doc_id` and `text`; null `ids` give empty text."""
    packed = encoded.select("doc_id", F.coalesce("ids", F.lit(b"")).alias("text"))

    def decode_batch(codec: Codec, batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return {"text": codec.decode(batch["text"])}

    return _mapped(packed, model_file, decode_batch, "doc_id long, text string")


class Codec:
    """Per-task encoder and decoder for a SentencePiece model."""

    def __init__(self, model: bytes):
        fields = list(_iter_protobuf_fields(model))
        pieces = [
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == _PIECES
        ]
        trainer_spec, normalizer_spec = (
            dict(
                _iter_protobuf_fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        if trainer_spec.get(_SPACE_AS_SUFFIX) or not normalizer_spec.get(
            _ESCAPE_SPACES, True
        ):
            raise ValueError(
                "only models that mark spaces at the start of pieces are supported"
            )
        types = np.array([piece.get(_PIECE_TYPE, 0) for piece in pieces])
        self._normalize = Normalizer(
            normalizer_spec.get(_CHARACTER_MAP, b""),
            [
                pieces[i][_PIECE_TEXT]
                for i in np.flatnonzero(types == _USER_DEFINED_PIECE)
            ],
            normalizer_spec.get(_DUMMY_PREFIX, True),
            normalizer_spec.get(_TRIM_SPACES, True),
        )
        piece_texts = [piece[_PIECE_TEXT].replace(SPACE_MARK, b" ") for piece in pieces]
        self._widths = np.where(
            types == _BYTE_PIECE, 1, list(map(len, piece_texts))
        ).astype(np.int32)
        spans_words = b" " not in piece_texts or any(
            b" " in text.lstrip(b" ") for text in piece_texts
        )
        self._by_word = trainer_spec.get(_MODEL_TYPE) == _BPE_MODEL and not spans_words
        self._decoder = SentencePieceProcessor(model_proto=model)
        self._segmenter = SentencePieceProcessor(model_proto=model + _NO_NORMALISATION)
        if min(self._decoder.bos_id(), self._decoder.eos_id()) < 0:
            raise ValueError("the model has no begin or end id")
        self._cache = WordCache(self._segments)

    def encode(self, texts: list[bytes]) -> dict[str, pa.Array]:
        """Encode the texts into the `ids`, `starts` and `ends` columns."""
        normalised = [self._normalize(text) for text in texts]
        data = np.frombuffer(b"".join(aligned.text for aligned in normalised), np.uint8)
        offsets = lengths_to_offsets([len(aligned.text) for aligned in normalised])
        is_space = data == 0x20
        split_points = (
            np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
            if self._by_word
            else offsets
        )
        segments, offsets = self._cache.encode(data, offsets, split_points)

        bos, eos, zero = np.int32(
            [[self._decoder.bos_id()], [self._decoder.eos_id()], [0]]
        )
        ids, starts, ends = [], [], []
        for aligned, text_segments in zip(
            normalised, np.split(segments, offsets[1:-1])
        ):
            boundaries = aligned.origins[
                np.concatenate([zero, zero, text_segments[1::2], zero]).cumsum()
            ]
            ids += [bos, text_segments[::2], eos]
            starts.append(boundaries[:-1])
            ends.append(boundaries[1:])
        offsets = lengths_to_offsets(np.diff(offsets) // 2 + 2)
        return {
            "ids": to_binary_array(np.concatenate(ids).astype("<u4"), offsets),
            "starts": to_list_array(np.concatenate(starts), offsets),
            "ends": to_list_array(np.concatenate(ends), offsets),
        }

    def decode(self, packed: pa.Array) -> pa.Array:
        """Decode each row of packed ids to text."""
        rows = (np.frombuffer(ids, "<u4").tolist() for ids in packed.to_pylist())
        return pa.array(
            [self._decoder.decode(ids) if ids else "" for ids in rows], pa.string()
        )

    def _segments(self, words: list[str]) -> pa.Array:
        """Return interleaved piece ids and byte widths for each normalised word."""
        ids_by_word = self._segmenter.encode(words, num_threads=1) if words else []
        offsets = lengths_to_offsets(list(map(len, ids_by_word)))
        ids = np.fromiter(chain.from_iterable(ids_by_word), np.int32, offsets[-1])
        widths = self._widths[ids]
        # An unknown piece takes the width of the text it replaces.
        is_unknown = ids == self._segmenter.unk_id()
        for word_index in np.unique(
            np.searchsorted(offsets, np.flatnonzero(is_unknown), "right") - 1
        ):
            word_slice = slice(offsets[word_index], offsets[word_index + 1])
            piece_texts = self._segmenter.encode(words[word_index], out_type=str)
            text_widths = [
                len(text.encode().replace(SPACE_MARK, b" ")) for text in piece_texts
            ]
            widths[word_slice] = np.where(
                is_unknown[word_slice], text_widths, widths[word_slice]
            )
        return to_list_array(np.column_stack([ids, widths]).ravel(), 2 * offsets)


def _mapped(
    df: DataFrame,
    model_file: str,
    batch_fn: Callable[[Codec, pa.RecordBatch], dict[str, pa.Array]],
    schema: str,
) -> DataFrame:
    model = Path(model_file).read_bytes()
    # Validate the model on the driver so that it fails here rather than in every task.
    Codec(model)
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = None
        for batch in split_batches_by_bytes(batches, _SLICE_BYTES):
            codec = codec or Codec(broadcast_model.value)
            yield pa.record_batch({"doc_id": batch["doc_id"], **batch_fn(codec, batch)})

    return df.withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(
        process_batches, schema
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and raw value of each field in a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value, shift = 0, 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += size
            yield number, message[offset - size : offset]
