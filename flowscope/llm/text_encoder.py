"""Batch text encoding with the ``tokenizers`` library, caching the ids of each distinct word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from flowscope.llm.arrays import (
    lengths_to_offsets,
    pack_binary_array,
    unpack_binary_array,
)
from flowscope.llm.word_cache import WordCache

_WORDS_PER_CALL = 500
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


class TextEncoder:
    """Encodes texts to the same ids as the tokenizer ``definition``, adding no special tokens.

    The library spends most of its time re-encoding repeated words. A plain byte-level tokenizer
    never merges across certain boundaries, so texts are split there and only uncached words are
    encoded. Any other tokenizer receives whole texts. All ids are below ``id_limit``.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._can_cut = _is_plain_byte_level(self._tokenizer)
        self._cache = WordCache()
        vocabulary = self._tokenizer.get_vocab()
        self.id_limit = max(vocabulary.values()) + 1
        # Byte-level tokens use one character per byte.
        self._token_bytes = np.zeros(self.id_limit, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self._added = [token.content for token in added_tokens.values()]
        self._token_bytes[list(added_tokens)] = [
            len(token.encode()) for token in self._added
        ]

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-text offsets, including the final end offset, and the flattened ids."""
        if not self._can_cut:
            encoded = [self._library_ids([text]) for text in texts.to_pylist()]
            return lengths_to_offsets([len(ids) for ids in encoded]), np.concatenate(
                encoded
            )
        text_offsets, data = unpack_binary_array(texts)
        word_offsets = self._cuts(texts, text_offsets, data)
        words = pack_binary_array(word_offsets, data).view(pa.string())
        offsets, data = unpack_binary_array(
            self._cache.encode(words, self._encode_words)
        )
        return offsets[word_offsets.searchsorted(text_offsets)] // 4, data.view("<u4")

    def _cuts(
        self, texts: pa.StringArray, offsets: np.ndarray, data: np.ndarray
    ) -> np.ndarray:
        """Return the byte offsets at which it is safe to split.

        These are between texts, before a word's leading space, and where an ASCII letter is
        followed by an ASCII non-letter.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_leading_space = (data[:-1] == ord(" ")) & (data[1:] > ord(" "))
        for lead_byte in _UNICODE_SPACE_LEAD_BYTES:
            is_leading_space &= data[1:] != lead_byte
        is_boundary[: len(is_leading_space)] = is_leading_space
        is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
        is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        # An added token may span these boundaries, so texts that contain one are not split.
        for token in self._added:
            for row in np.flatnonzero(pc.match_substring(texts, token)):
                is_boundary[offsets[row] : offsets[row + 1]] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_words(self, words: pa.StringArray) -> pa.BinaryArray:
        """Encode words in batches, recovering word boundaries from the token byte lengths."""
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        batch_starts = range(0, max(len(word_list), 1), _WORDS_PER_CALL)
        ids = np.concatenate(
            [
                self._library_ids(word_list[i : i + _WORDS_PER_CALL])
                for i in batch_starts
            ]
        )
        word_offsets, _ = unpack_binary_array(words)
        return pack_binary_array(
            lengths_to_offsets(self._token_bytes.take(ids)).searchsorted(word_offsets),
            ids,
        )

    def _library_ids(self, segments: list[str]) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [segments], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4")


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether words are split by the standard regex and tokens match their bytes exactly."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and isinstance(model, BPE)
        and pre_tokenizer.use_regex
        and not (tokenizer.normalizer or pre_tokenizer.add_prefix_space)
        and not (
            model.continuing_subword_prefix or model.end_of_word_suffix or model.dropout
        )
        and not any(token.lstrip or token.rstrip for token in added_tokens)
        and None not in map(model.token_to_id, ByteLevel.alphabet())
    )
