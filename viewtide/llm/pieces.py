r"""Vectorized pre-tokenization using the split pattern of the public byte-level BPE rank files.

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Whether a match starts at a character depends only on a few neighbouring characters, so all match
boundaries in a batch are computed at once. This is several times faster than regex matching, and
it does not depend on the Unicode version supported by a regex module.
"""

import sys

import numpy as np
import pyarrow as pa
import tiktoken

from viewtide.llm.arrays import changes, sizes_to_offsets
from viewtide.llm.texts import SPACE, to_code_points

# Suffixes that the pattern splits into separate pre-tokens.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
SYMBOL, LETTER, NUMBER, BLANK = range(4)
SURROGATES = range(0xD800, 0xE000)


def character_kinds() -> np.ndarray:
    """Return the character class of every code point, as classified by tiktoken."""
    class_table = np.full(sys.maxunicode + 1, SYMBOL, np.uint8)
    code_points = np.delete(np.arange(len(class_table), dtype="<u4"), SURROGATES)
    all_chars = code_points.tobytes().decode("utf-32-le")
    byte_ranks = {bytes([n]): n for n in range(256)}
    for char_class, pattern in (
        (LETTER, r"\p{L}+"),
        (NUMBER, r"\p{N}+"),
        (BLANK, r"\s+"),
    ):
        encoding = tiktoken.Encoding(
            "sieve", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        class_table[
            to_code_points(bytes(encoding.encode_ordinary(all_chars)).decode())
        ] = char_class
    return class_table


def pretokenize(
    texts: list[str], class_table: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the pre-tokens of all texts as a flat binary array, and each text's offset into it."""
    joined = "".join(texts)
    text_offsets = sizes_to_offsets([len(text) for text in texts])
    code_points = to_code_points(joined)
    char_classes = class_table[code_points]
    continues_text = np.ones(len(code_points) + 1, bool)
    continues_text[text_offsets] = False
    is_start = np.append(changes([char_classes]), True) | ~continues_text

    # Split off the last whitespace character before other text; a plain space joins the next pre-token.
    last_whitespace = np.flatnonzero(
        (char_classes == BLANK) & is_start[1:] & continues_text[1:]
    )
    is_start[last_whitespace] = True
    is_start[last_whitespace + 1] = code_points[last_whitespace] != SPACE

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            matches = matches[continues_text[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + len(contraction)] = True

    data = joined.encode()
    boundaries = np.flatnonzero(is_start)
    byte_offsets = np.flatnonzero(np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80)
    buffers = [None, pa.py_buffer(byte_offsets[boundaries]), pa.py_buffer(data)]
    pretokens = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    return pretokens, np.searchsorted(boundaries, text_offsets)
