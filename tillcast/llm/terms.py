"""The words and stems of many texts as hashes, for use inside tasks."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillcast.llm.words import hash_spans, split_words

# A stem is the start of a word, which its inflections share.
STEM_BYTES = 6

# The punctuation, symbols and spaces of Latin-1 and of the General Punctuation block.
_UNICODE_PUNCTUATION = r"[\x{80}-\x{BF}\x{2000}-\x{206F}]"
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


class Terms(NamedTuple):
    """Word i stands in text ``owner[i]``. A word too short to have a stem is its own."""

    n_words: np.ndarray
    owner: np.ndarray
    words: np.ndarray
    stems: np.ndarray

    def find(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The text and the place in ``vocabulary`` of each word that is listed there, itself or else by its stem."""
        listed = pa.array(vocabulary, pa.int64())
        places = (
            pc.coalesce(
                pc.index_in(self.words, listed), pc.index_in(self.stems, listed)
            )
            .fill_null(-1)
            .to_numpy()
        )
        return self.owner[places >= 0], places[places >= 0]

    def distinct(self) -> pa.Table:
        """Each ``term`` of each ``owner`` once."""
        has_stem = self.stems != self.words
        owners = np.append(self.owner, self.owner[has_stem])
        terms = np.append(self.words, self.stems[has_stem])
        pairs = {"owner": owners, "term": terms}
        return (
            pa.table(pairs).group_by(["owner", "term"], use_threads=False).aggregate([])
        )


def extract_terms(texts: pa.Array) -> Terms:
    """The runs of letters and digits in the texts, in lower case. A null text has none."""
    words = split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "),
        _IS_WORD_BYTE,
    )
    hashes = words.hashes()
    stems = hashes.copy()
    long = np.flatnonzero(words.lengths >= STEM_BYTES)
    stems[long] = ~hash_spans(
        words.data, words.starts[long], np.full(len(long), STEM_BYTES)
    )
    owner = np.repeat(np.arange(len(texts)), words.counts())
    return Terms(words.counts(), owner, hashes.view(np.int64), stems.view(np.int64))
