"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from aerostrata.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    to_list_array,
    offsets_to_row_indices,
    split_batches_by_bytes,
)
from aerostrata.llm.tables import sanitized_text
from aerostrata.llm.word_cache import WordCache

_SLICE_BYTES = 2**22
# The tokenizer is fastest on texts that fit in the CPU cache.
_WORDS_PER_TEXT = 64
_PUNCTUATION = frozenset(b'.,;:!?)"\n')


def token_pieces(
    docs: DataFrame, tokenizer_file: str, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize documents and return one row per chunk of at most `max_length` tokens.

    The output columns are `doc_id`, `piece` (chunk index), `start` (token offset in the document),
    `length` and `ids` (packed as little-endian unsigned 32-bit integers).

    Each document is encoded with the `tokenizers` file, without adding special tokens, and
    `eos_id` is appended. Only documents longer than `max_length` tokens are split: the first chunk
    holds the remainder and the others are full.

    Null or empty text yields only `eos_id`. Rows are chunked independently, regardless of `doc_id`.
    """
    if max_length < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    by_word = _preserves_word_boundaries(config)
    punctuation = _PUNCTUATION.difference(
        *(token["content"].encode() for token in config["added_tokens"])
    )
    broadcast_json = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = None
        for batch in split_batches_by_bytes(batches, _SLICE_BYTES):
            cache = cache or WordCache(_make_encoder(broadcast_json.value, by_word))
            data, offsets = flatten_bytes(batch["text"])
            split_points = (
                np.append(
                    _find_word_ends(data),
                    _find_punctuation_boundaries(data, punctuation),
                )
                if by_word
                else offsets
            )
            ids, offsets = cache.encode(data, offsets, split_points)
            ids = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
            yield _split_into_pieces(
                batch["doc_id"], ids, np.diff(offsets) + 1, max_length
            )

    return docs.select(F.col("doc_id").cast("long"), sanitized_text()).mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


def _make_encoder(
    tokenizer_json: str, by_word: bool
) -> Callable[[list[str]], pa.Array]:
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not by_word:
        return partial(_encode_texts, tokenizer)
    # A byte-level vocabulary represents each byte as one character.
    token_lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    lengths_by_id = np.bincount(
        list(token_lengths), list(token_lengths.values())
    ).astype(np.int64)
    return partial(_encode_words, tokenizer, lengths_by_id)


def _preserves_word_boundaries(config: dict) -> bool:
    """Check that tokens cover every byte and always split at a space after non-whitespace."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and all(
            re.fullmatch("[!-~]+", token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return the offsets of spaces that are guaranteed not to follow whitespace.

    All multibyte UTF-8 whitespace starts with the byte C2 or E1 to E3.
    """
    spaces = np.flatnonzero(data[3:] == 0x20) + 3
    maybe_multibyte_space = (data[spaces - 2] == 0xC2) | (
        data[spaces - 3] - np.uint8(0xE1) < 3
    )
    return spaces[(data[spaces - 1] > 0x20) & ~maybe_multibyte_space]


def _find_punctuation_boundaries(
    data: np.ndarray, punctuation: frozenset[int]
) -> np.ndarray:
    """Return offsets where `punctuation` follows an ASCII letter or a letter follows a lone newline.

    No token spans these boundaries, so a word is encoded once regardless of adjacent punctuation.
    """
    is_punctuation = data.tobytes().translate(
        bytes(byte in punctuation for byte in range(256))
    )
    offsets = np.flatnonzero(np.frombuffer(is_punctuation, bool)[1:-1]) + 1
    prev_bytes = data[offsets - 1]
    is_lone_newline = (
        (data[offsets] == 0x0A) & (prev_bytes > 0x20) & (prev_bytes < 0x7F)
    )
    return np.append(
        offsets[_is_letter(prev_bytes)],
        offsets[is_lone_newline & _is_letter(data[offsets + 1])] + 1,
    )


def _is_letter(data: np.ndarray) -> np.ndarray:
    return (data | 0x20) - np.uint8(ord("a")) < 26


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> pa.Array:
    ids = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    return pa.array(ids, pa.list_(pa.uint32()))


def _encode_words(
    tokenizer: Tokenizer, token_lengths: np.ndarray, words: list[str]
) -> pa.Array:
    """Encode words, concatenating those that tokenize independently to halve the cost."""
    groups = []
    for previous, word in pairwise([" ", *words]):
        if (
            previous[-1].isspace()
            or word[0] != " "
            or len(groups[-1]) == _WORDS_PER_TEXT
        ):
            groups.append([])
        groups[-1].append(word)
    encodings = tokenizer.encode_batch_fast(
        ["".join(group) for group in groups], add_special_tokens=False
    )
    ids = np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
    )
    word_offsets = lengths_to_offsets([len(word.encode()) for word in words])
    return to_list_array(
        ids, np.searchsorted(lengths_to_offsets(token_lengths[ids]), word_offsets)
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    chunk_counts = -(-doc_lengths // max_length)
    chunk_offsets = lengths_to_offsets(chunk_counts)
    doc_index = offsets_to_row_indices(chunk_offsets)
    chunk_index = np.arange(len(doc_index)) - chunk_offsets[doc_index]
    stop = (
        doc_lengths[doc_index]
        - (chunk_counts[doc_index] - 1 - chunk_index) * max_length
    )
    start = np.maximum(stop - max_length, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": chunk_index.astype(np.int32),
            "start": start,
            "length": stop - start,
            "ids": to_binary_array(ids, lengths_to_offsets(stop - start)),
        }
    )
