"""Token ids of many texts at once, for use inside tasks."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillcast.llm.words import (
    NOT_WHITESPACE,
    counts_to_offsets,
    texts_to_buffers,
    texts_from_buffers,
)

MAX_CACHE_BYTES = 32 * 1024 * 1024

_WORDS_PER_CALL = 256
# The bytes that can open a white-space character in UTF-8, besides those up to 0x20.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


class Encoder:
    """Encodes texts with the tokenizer of a JSON ``definition``, without adding special tokens."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the offsets between the texts. Null counts as empty."""
        ids = [
            np.array(
                self._tokenizer.encode_batch_fast(
                    [text or ""], add_special_tokens=False
                )[0].ids,
                np.uint32,
            )
            for text in texts.to_pylist()
        ]
        return np.concatenate([np.empty(0, np.uint32), *ids]), counts_to_offsets(
            [len(each) for each in ids]
        )


class WordEncoder(Encoder):
    """Gives the same ids several times faster for byte-level BPE, which starts afresh at every word opening.

    Each distinct word is encoded once, and up to ``MEMO_BYTES`` of them are remembered.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        # An added token is split off first, so the white space before it stays with what precedes.
        added = {
            ord(token.content[0])
            for token in self._tokenizer.get_added_tokens_decoder().values()
        }
        self._can_open = np.array(
            [
                byte > 0x20 and byte not in added.union(_WHITESPACE_LEAD_BYTES)
                for byte in range(256)
            ]
        )
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = texts_to_buffers(texts)
        is_cut = self._openings(data, bounds)
        is_cut[bounds] = True
        cuts = np.flatnonzero(is_cut)
        words = texts_from_buffers(data, cuts).dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(cuts, bounds)],
        )

    def _openings(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Mark each white-space byte that a visible character of the same text follows."""
        opens = np.zeros(len(data) + 1, bool)
        opens[:-2] = ~NOT_WHITESPACE.take(data[:-1]) & self._can_open.take(data[1:])
        opens[bounds - 1] = False
        return opens

    def _recall(self, words: pa.Array) -> pa.LargeListArray:
        matches = pc.index_in(self._known, words).fill_null(-1).to_numpy()
        places = np.full(len(words), -1)
        places[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new = words.filter(places < 0)
        places[places < 0] = len(self._known) + np.arange(len(new))
        ids = pa.concat_arrays([self._known_ids, self._encode_words(new)])
        if self._known.nbytes + new.nbytes + ids.nbytes <= MAX_CACHE_BYTES:
            self._known, self._known_ids = pa.concat_arrays([self._known, new]), ids
        return ids.take(places)

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Encode many words as one text, and part the ids again by the bytes that each token stands for."""
        data, bounds = texts_to_buffers(words)
        is_cut = ~self._openings(data, bounds)[bounds]
        is_cut[::_WORDS_PER_CALL] = True
        ids, _ = super().encode(texts_from_buffers(data, bounds[is_cut]))
        return pa.LargeListArray.from_arrays(
            np.searchsorted(counts_to_offsets(self._token_bytes[ids]), bounds), ids
        )


def select_encoder_class(definition: str) -> type[Encoder]:
    """``WordEncoder`` for a byte-level tokenizer that neither rewrites text nor joins words, else ``Encoder``."""
    parts = json.loads(definition)
    splitter = parts["pre_tokenizer"] or {}
    byte_level = splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True)
    plain_extras = all(
        all("!" <= char <= "~" for char in token["content"])
        and not (token["lstrip"] or token["rstrip"])
        for token in parts["added_tokens"]
    )
    by_word = (
        byte_level
        and not splitter["add_prefix_space"]
        and parts["normalizer"] is None
        and plain_extras
    )
    return WordEncoder if by_word else Encoder
