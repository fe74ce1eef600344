"""Tokenize each distinct word once per task and build text encodings from the cached results."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from aerostrata.llm.arrays import to_binary_array

# Maximum bytes of distinct words cached per task. Words seen first tend to be the most frequent.
_MAX_CACHE_BYTES = 2**22
_WORDS_PER_CALL = 4096


class WordCache:
    """Cache for `encode`, which maps a list of words to an Arrow array with one list per word."""

    def __init__(self, encode: Callable[[list[str]], pa.Array]):
        self._encode = encode
        self._words = pa.array([], pa.binary())
        self._encodings = encode([])

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, split_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts and return the flattened encodings with their per-text offsets.

        No token may span any of the `split_points`.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[split_points] = is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        num_cached = len(self._words)
        dict_array = pa.concat_arrays(
            [self._words, to_binary_array(data, boundaries)]
        ).dictionary_encode()
        words = dict_array.dictionary
        new_encodings = (
            self._encode(
                words.slice(start, _WORDS_PER_CALL).cast(pa.string()).to_pylist()
            )
            for start in range(num_cached, len(words), _WORDS_PER_CALL)
        )
        encodings = pa.concat_arrays([self._encodings, *new_encodings])
        word_ends = np.frombuffer(words.buffers()[1], np.int32, len(words) + 1)[1:]
        num_to_cache = np.searchsorted(word_ends, _MAX_CACHE_BYTES)
        self._words, self._encodings = words[:num_to_cache], encodings[:num_to_cache]
        batch_encodings = encodings.take(dict_array.indices[num_cached:])
        text_offsets = batch_encodings.offsets.to_numpy()[
            np.searchsorted(boundaries, offsets)
        ]
        return batch_encodings.values.to_numpy(), text_offsets.astype(np.int64)
