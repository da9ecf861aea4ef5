"""Encode text to token ids with a ``tokenizers`` file, caching the ids of each distinct word."""

import functools
import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from sproutline.llm.documents import TOKEN_ID_DTYPE

_WORD_BATCH_SIZE = 2_000
# Approximate memory limit for the words cached across batches.
_MAX_CACHE_BYTES = 24 * 2**20


class TokenEncoder:
    """A caching encoder that produces exactly the same ids as the wrapped tokenizer.

    Special-token strings are encoded as ordinary text.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        vocabulary = tokenizer.get_vocab()
        self._tokenizer = tokenizer
        self._words_are_independent = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and vocabulary.keys() >= set(ByteLevel.alphabet())
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )
        # A byte-level vocabulary represents each byte as one character.
        self._n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._n_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids for each text. The batch must not contain nulls."""
        if not self._words_are_independent:
            return [self._encode([text]) for text in texts.to_pylist()]

        words, text_offsets = _split_words(texts.cast(pa.large_string()))
        cache_indices = self._learn(words)
        ids_per_word = self._known_ids.take(cache_indices)
        ids = ids_per_word.values.to_numpy()
        offsets = ids_per_word.offsets.to_numpy()[text_offsets]
        if self._known_words.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        return [ids[start:end] for start, end in itertools.pairwise(offsets)]

    def _learn(self, words: pa.Array) -> pa.Array:
        """Encode and cache any new words, and return the cache index of every input word."""
        n_cached = len(self._known_words)
        dict_array = pa.concat_arrays([self._known_words, words]).dictionary_encode()
        new_words = dict_array.dictionary[n_cached:]
        batches = (
            new_words.slice(n, _WORD_BATCH_SIZE)
            for n in range(0, len(new_words) + 1, _WORD_BATCH_SIZE)
        )
        ids = np.concatenate([self._encode(batch.to_pylist()) for batch in batches])
        word_ends = np.cumulative_sum(pc.binary_length(new_words), include_initial=True)
        offsets = np.searchsorted(self._n_bytes[ids].cumsum(), word_ends, "right")
        new_ids = pa.ListArray.from_arrays(offsets, ids)
        self._known_words = dict_array.dictionary
        self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return dict_array.indices[n_cached:]

    def _forget(self) -> None:
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def _encode(self, parts: list[str]) -> np.ndarray:
        """Encode each part independently and return the concatenated token ids."""
        options = {"is_pretokenized": True, "add_special_tokens": False}
        return np.array(
            self._tokenizer.encode_batch_fast([parts], **options)[0].ids, TOKEN_ID_DTYPE
        )


@functools.lru_cache(maxsize=1)
def load(tokenizer_path: str) -> TokenEncoder:
    return TokenEncoder(Tokenizer.from_file(tokenizer_path))


def _split_words(texts: pa.LargeStringArray) -> tuple[pa.Array, np.ndarray]:
    """Split texts, without copying, at positions where a byte-level tokenizer always splits.

    Splits occur before whitespace or punctuation that ends a word, and after a single newline.
    Returns the words, and the index of each text's first word followed by the total word count.
    """
    _, offsets_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset :][
        : len(texts) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[
        text_offsets[0] : text_offsets[-1]
    ]
    prev2 = data[:-2]
    prev = data[1:-1]
    current = data[2:]

    def in_range(byte_values: np.ndarray, low: str, high: str) -> np.ndarray:
        return (byte_values >= ord(low)) & (byte_values <= ord(high))

    # Two-byte UTF-8 characters with a lead byte in 0xC3-0xDF are never whitespace.
    follows_non_whitespace = in_range(prev, "!", "~") | in_range(prev2, "\xc3", "\xdf")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = follows_non_whitespace & (
        (current == ord(" ")) | (current == ord("\n"))
    )
    is_boundary[2:-1] |= in_range(prev, "a", "z") & in_range(current, ",", "/")
    is_boundary[2:-1] |= (
        in_range(prev2, "!", "~") & (prev == ord("\n")) & in_range(current, "!", "~")
    )
    is_boundary[text_offsets - text_offsets[0]] = True
    word_offsets = np.flatnonzero(is_boundary) + text_offsets[0]
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), data_buffer
    )
    return words, np.searchsorted(word_offsets, text_offsets)
