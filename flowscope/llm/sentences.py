"""Vectorized splitting of text batches into sentences and words, with no per-word Python loop."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowscope.llm.arrays import distinct, pack_binary_array, unpack_binary_array

# Sentence terminators in ASCII and in East Asian scripts.
_TERMINATORS = ".!?\n"
_FULLWIDTH_TERMINATORS = "。！？"
_SENTENCE_PATTERN = re.compile(
    f"[^{_TERMINATORS}{_FULLWIDTH_TERMINATORS}]*(?:[{_TERMINATORS}{_FULLWIDTH_TERMINATORS}]|\\Z)"
)


def _normalize_byte(byte: int) -> int:
    if chr(byte) in _TERMINATORS:
        return ord("\n")
    return byte if byte > 127 or chr(byte).isalnum() else ord(" ")


_NORMALIZED_BYTES = np.array([_normalize_byte(byte) for byte in range(256)], np.uint8)


class Sentences:
    """The sentences in ``texts`` with at least one word (a lower-cased run of letters or digits).

    ``text_of`` maps each sentence to its text's index in ``texts``, and ``number`` to its index in
    that text's :func:`sentence_spans`. ``vocabulary`` lists the distinct words.
    """

    def __init__(self, texts: pa.StringArray):
        texts = pc.replace_substring_regex(
            pc.utf8_lower(texts), f"[{_FULLWIDTH_TERMINATORS}]", "."
        )
        offsets, data = unpack_binary_array(
            pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM\pN]", " ")
        )
        segments = pc.split_pattern(
            pack_binary_array(offsets, _NORMALIZED_BYTES.take(data)).view(pa.string()),
            "\n",
        )
        words = pc.ascii_split_whitespace(segments.flatten())
        encoded = words.flatten().dictionary_encode()
        self.vocabulary = encoded.dictionary

        indices = encoded.indices.to_numpy()
        is_word = indices != self.vocabulary.index("").as_py()
        word_to_segment = words.value_parent_indices().to_numpy()[is_word]
        has_word = np.bincount(word_to_segment, minlength=len(words)) > 0
        self._words = indices[is_word]
        self._sentence_of_word = (np.cumsum(has_word) - 1)[word_to_segment]
        self.text_of = segments.value_parent_indices().to_numpy()[has_word]
        self.number = (
            np.flatnonzero(has_word) - segments.offsets.to_numpy()[self.text_of]
        )

    def words_by_text(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, ``vocabulary`` index) pairs as two arrays."""
        return _distinct_pairs(self.text_of[self._sentence_of_word], self._words)

    def find(self, lexicon: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (sentence index, ``lexicon`` index) matches as two arrays."""
        terms = (
            pc.index_in(self.vocabulary, lexicon)
            .fill_null(-1)
            .to_numpy()
            .take(self._words)
        )
        matches = np.flatnonzero(terms >= 0)
        return _distinct_pairs(self._sentence_of_word[matches], terms[matches])


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = distinct(first.astype(np.int64) << 32 | second)
    return pairs >> 32, pairs & 0xFFFFFFFF


def sentence_spans(text: str) -> list[tuple[int, int]]:
    """Return the (start, stop) character offsets of each sentence, including its terminator."""
    return [match.span() for match in _SENTENCE_PATTERN.finditer(text)]
