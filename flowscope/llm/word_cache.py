"""Cache token ids per word, since most words in a corpus are repeats."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_BYTES = 48 * 2**20


class WordCache:
    """A cache of encoded words that is cleared whenever it exceeds its size limit."""

    def __init__(self):
        self._forget()

    def encode(
        self,
        words: pa.StringArray,
        encode_misses: Callable[[pa.StringArray], pa.BinaryArray],
    ) -> pa.BinaryArray:
        """Return each word's packed ids, passing distinct uncached words to ``encode_misses``."""
        if self._words.nbytes + self._ids.nbytes > _MAX_BYTES:
            self._forget()
        dict_encoded = words.dictionary_encode()
        # Build the hash table from the batch, which has far fewer words than the cache.
        matches = (
            pc.index_in(self._words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        hit_idx = np.flatnonzero(matches >= 0)
        is_miss = np.ones(len(dict_encoded.dictionary), bool)
        is_miss[matches[hit_idx]] = False
        new_words = dict_encoded.dictionary.filter(is_miss)
        new_ids = encode_misses(new_words)

        ids = pa.concat_arrays([self._ids.take(hit_idx), new_ids])
        dict_positions = np.concatenate([matches[hit_idx], np.flatnonzero(is_miss)])
        self._words, self._ids = (
            pa.concat_arrays([self._words, new_words]),
            pa.concat_arrays([self._ids, new_ids]),
        )
        return ids.take(dict_positions.argsort()).take(dict_encoded.indices)

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
