"""Shared case folding and word tokenization utilities."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of ASCII letters, digits and non-ASCII characters.
_IS_WORD_BYTE = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))
_SEPARATORS = bytes(byte for byte in range(256) if not _IS_WORD_BYTE[byte])


class Words(NamedTuple):
    """A tokenized batch of texts, concatenated in ``joined`` with a newline after each text."""

    joined: bytes
    text_starts: (
        np.ndarray
    )  # start offset of each text in ``joined``, plus the final end offset
    starts: np.ndarray  # start offset of each word in ``joined``
    codes: np.ndarray  # each word's index in ``vocabulary``
    vocabulary: pa.Array  # distinct words, ASCII-lowercased

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(np.searchsorted(self.starts, self.text_starts))


def split_words(texts: list[bytes]) -> Words:
    """Split UTF-8 texts into words without allocating a Python object per word."""
    joined = b"\n".join([*texts, b""])
    in_word = np.frombuffer(joined.translate(_IS_WORD_BYTE), np.bool_)
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    word_bytes = joined.lower().translate(None, _SEPARATORS)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(word_bytes),
    ]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    return Words(
        joined, text_starts, starts.copy(), words.indices.to_numpy(), words.dictionary
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def coalesce_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    # ``translate`` is several times slower and differs from ``lower`` only for non-ASCII text.
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
