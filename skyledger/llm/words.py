"""Word tokenization for Spark columns and Arrow batches. Only ASCII letters are lowercased."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.llm.batches import to_binary_array, to_byte_buffer, numbers

WHITESPACE = string.whitespace.encode()
WHITESPACE_AND_PUNCTUATION = bytes(
    code for code in range(128) if not chr(code).isalnum()
)


def word_array(text_column: str, separators: bytes = WHITESPACE) -> Column:
    """Tokenize a text column into an array of lowercase words."""
    pattern = "[^" + "".join(f"\\x{code:02X}" for code in separators) + "]+"
    return F.regexp_extract_all(
        F.translate(text_column, string.ascii_uppercase, string.ascii_lowercase),
        F.lit(pattern),
        0,
    )


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch of texts. Text ``i`` is ``vocabulary[ids[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the source text for each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> TokenizedTexts:
    """Tokenize a batch of texts into lowercase UTF-8 words. Null texts produce no words."""
    data, offsets = to_byte_buffer(pc.ascii_lower(texts))
    is_word_byte = np.frombuffer(
        data.tobytes().translate(bytes(code not in separators for code in range(256))),
        bool,
    )
    follows_boundary = np.append(True, ~is_word_byte)
    follows_boundary[offsets] = True
    is_start = is_word_byte & follows_boundary[:-1]
    word_bytes = data[is_word_byte]
    words = to_binary_array(
        word_bytes, np.append(np.flatnonzero(is_start[is_word_byte]), len(word_bytes))
    ).dictionary_encode()
    return TokenizedTexts(
        words.dictionary,
        numbers(words.indices),
        np.searchsorted(np.flatnonzero(is_start), offsets),
    )
