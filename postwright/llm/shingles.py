"""Word shingle sets for near-duplicate detection."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from postwright.llm.batches import iter_text_slices, split_words

# 2 ** 64 divided by the golden ratio, the usual multiplier for mixing bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _hash_windows(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return one hash for each sliding window of `width` word hashes."""
    window_hashes = word_hashes
    for offset in range(1, width):
        mixed = window_hashes[:-1] * _HASH_MULTIPLIER
        window_hashes = (mixed ^ (mixed >> np.uint64(32))) + word_hashes[offset:]
    return window_hashes.view(np.int64)


def compute_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct 64-bit shingle hashes in ascending order, after ASCII lowercasing.

    A text with fewer than `width` words has a single shingle, and a text with no words has none.
    """
    for text_slice in iter_text_slices(texts):
        words, offsets = split_words(pc.ascii_lower(texts[text_slice]))
        unique_words = words.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64
        )[words.indices.to_numpy()]
        window_hashes = _hash_windows(word_hashes, width)
        for start, end in pairwise(offsets.tolist()):
            if end - start < width:
                yield _hash_windows(word_hashes[start:end], end - start)
            else:
                sorted_hashes = np.sort(window_hashes[start : end - width + 1])
                yield sorted_hashes[
                    np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
                ]
