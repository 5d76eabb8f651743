"""Tokenise a batch of texts and hash the token features with vectorised NumPy operations."""

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Tokens are runs of letters and digits in any script. This is the equivalent regular expression for Spark.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"

PREFIX_LENGTHS = (3, 4, 5, 6, 7)
SUFFIX_LENGTH = 3

_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Tokens:
    """Per-token arrays: the source text's index, character offsets in that text, and a column of feature hashes."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray

    @property
    def follows(self) -> np.ndarray:
        """Boolean mask of the tokens that have a preceding token in the same text."""
        return np.diff(self.text, prepend=-1) == 0


class Tokeniser:
    """Extract tokens and their features: the lowercased word, its prefixes and suffix, and the adjacent words."""

    def __init__(self):
        self._folded = np.zeros(sys.maxunicode + 1, np.uint32)
        self._known = np.zeros(sys.maxunicode + 1, bool)

    def __call__(self, texts: Sequence[str]) -> Tokens:
        chars = self._fold(
            np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32)
        )
        boundaries = np.flatnonzero(np.diff(chars > 0)) + 1
        start, end = boundaries[::2], boundaries[1::2]
        text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        text_index = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(start, text_starts))
        )

        # Polynomial rolling hash: with prefix sums of char * base ** position, a substring hash is one subtraction.
        powers = np.cumprod(np.full(len(chars), _HASH_BASE, np.uint64))
        rescale = powers[::-1][start] * np.uint64(pow(_HASH_BASE, -len(chars), 2**64))
        sums = np.cumsum(np.multiply(powers, chars, out=powers), out=powers)
        start_sums = sums[start - 1]
        word_hash = (sums[end - 1] - start_sums) * rescale
        prefixes = [
            (sums[np.minimum(start + size, end) - 1] - start_sums) * rescale
            + (end - start > size)
            for size in PREFIX_LENGTHS
        ]
        suffix_chars = (
            chars[np.maximum(end - offset, start) - 1].astype(np.uint64)
            for offset in range(SUFFIX_LENGTH)
        )
        suffix = sum(
            char << sys.maxunicode.bit_length() * offset
            for offset, char in enumerate(suffix_chars)
        )
        has_previous = np.diff(text_index, prepend=-1) == 0
        neighbours = [
            np.roll(word_hash, 1) * has_previous,
            np.roll(word_hash * has_previous, -1),
        ]
        features = np.array([word_hash, *prefixes, suffix, *neighbours])
        features += np.cumprod(
            np.full((len(features), 1), _HASH_BASE + 2, np.uint64), axis=0
        )
        return Tokens(
            text_index,
            start - text_starts[text_index],
            end - text_starts[text_index],
            features,
        )

    def _fold(self, code_points: np.ndarray) -> np.ndarray:
        """Lowercase alphanumeric code points and map all others to 0. Results are cached per code point."""
        for code_point in np.unique(code_points[~self._known[code_points]]).tolist():
            self._folded[code_point] = (
                ord(chr(code_point).lower()[0]) if chr(code_point).isalnum() else 0
            )
            self._known[code_point] = True
        return self._folded[code_points]
