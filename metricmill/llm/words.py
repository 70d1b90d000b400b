"""Vectorized tokenization of a batch of texts, without creating a Python object per word."""

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


class TokenizedTexts(NamedTuple):
    """Tokens for a batch of texts. Text ``i`` maps to ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.LargeBinaryArray
    bounds: np.ndarray


def split_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Split on ASCII ``separators`` into UTF-8 tokens, lowercasing A-Z. Nulls yield no tokens."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    byte_map = bytes.maketrans(
        ascii_uppercase.encode() + separators,
        ascii_lowercase.encode() + b" " * len(separators),
    )
    chars = np.frombuffer(
        data[offsets[0] : offsets[-1]].to_pybytes().translate(byte_map), np.uint8
    )
    offsets = offsets - offsets[0]

    in_word = chars != ord(" ")
    continues_word = np.zeros(len(chars) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    word_starts = np.flatnonzero(in_word & ~continues_word[:-1])
    word_ends = np.flatnonzero(in_word & ~continues_word[1:])

    word_offsets = np.append(0, np.cumsum(word_ends - word_starts + 1))
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(chars[in_word])]
    values = pa.Array.from_buffers(pa.large_binary(), len(word_starts), buffers)
    return TokenizedTexts(values, np.searchsorted(word_starts, offsets))
