"""Tokenization with the `tokenizers` library, producing token ids as little-endian unsigned 32-bit integers."""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from postwright.llm.batches import release_memory, iter_text_slices, split_words

TOKEN_ID_DTYPE = np.dtype("<u4")

# Matches a word of Latin-1 letters and its trailing punctuation.
_PLAIN_WORD_PATTERN = "^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<closing>[[:punct:]]*)$"
_PROBE_TEXT = " Two  Words, it's\tÉté...\r\nStraße 42 (x)! "

_WORDS_PER_BATCH = 500


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file. `folder` defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts without special tokens.

    Some tokenizers ignore case and whitespace and mark the end of each word. For these, a text's ids are its words' ids
    concatenated, so each distinct word in a batch is encoded only once, which is several times faster.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = False
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            vocabulary = self._tokenizer.get_vocab()
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
            self._by_word = (
                next(self._encode_by_word(pa.array([_PROBE_TEXT])))
                == self._ids(_PROBE_TEXT).tobytes()
            )

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        return (
            self._encode_by_word(texts) if self._by_word else self._encode_whole(texts)
        )

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            TOKEN_ID_DTYPE,
        )

    def _encode_whole(self, texts: pa.Array) -> Iterator[bytes]:
        return (self._ids(text.as_py()).tobytes() for text in texts)

    def _encode_by_word(self, texts: pa.Array) -> Iterator[bytes]:
        words, offsets = split_words(texts)
        release_memory()
        ids = self._encode_spellings(words.dictionary)
        release_memory()
        for text_slice in iter_text_slices(texts, 1):
            slice_offsets = offsets[text_slice.start : text_slice.stop + 1]
            ids_by_text = pa.ListArray.from_arrays(
                slice_offsets - slice_offsets[0],
                ids.take(words.indices[slice_offsets[0] : slice_offsets[-1]]),
            )
            yield from pc.binary_join(ids_by_text, b"").to_pylist()

    def _encode_spellings(self, words: pa.Array) -> pa.Array:
        """Return each word's ids. Many differ only in case or trailing punctuation, so each stem is encoded once."""
        letters, punctuation = pc.extract_regex(words, _PLAIN_WORD_PATTERN).flatten()
        stems = pc.utf8_lower(letters).dictionary_encode()
        remainders = pc.coalesce(punctuation, words).dictionary_encode()
        stem_batches = (
            stems.dictionary[i : i + _WORDS_PER_BATCH]
            for i in range(0, len(stems.dictionary), _WORDS_PER_BATCH)
        )
        stem_ids = pa.chunked_array(
            map(self._encode_stems, stem_batches), pa.binary()
        ).combine_chunks()
        remainder_ids = pa.array(self._encode_whole(remainders.dictionary), pa.binary())
        parts = stem_ids.take(stems.indices), remainder_ids.take(remainders.indices)
        return pc.binary_join_element_wise(*parts, b"", null_handling="replace")

    def _encode_stems(self, stems: pa.Array) -> pa.Array:
        """Encode the stems as one text, which is cheaper than one at a time, then split at end-of-word tokens."""
        ids = self._ids(" ".join(stems.to_numpy(zero_copy_only=False)))
        offsets = (
            np.flatnonzero(np.concatenate([[True], self._ends_word[ids]])).astype(
                np.int32
            )
            * TOKEN_ID_DTYPE.itemsize
        )
        if len(offsets) != len(stems) + 1:
            return pa.array(self._encode_whole(stems), pa.binary())
        return pa.Array.from_buffers(
            pa.binary(), len(stems), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        )
