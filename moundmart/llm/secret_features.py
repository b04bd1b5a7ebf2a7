"""Vectorized tokenization and feature extraction for the secret tagger."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

import numpy as np

from moundmart.llm.crf import VALUE_BITS

HEX_LETTER, LOWER, UPPER, DIGIT, JOINER, FOREIGN, MARK = (1 << bit for bit in range(7))
# Upper bin edges for token length, code punctuation per token, and token count per text.
LENGTH_BINS = (3, 5, 7, 11, 15, 19, 23, 31, 39, 63)
CODE_RATIO_BINS = (0.02, 0.15)
TOKEN_COUNT_BINS = (8,)
CODE_PUNCTUATION = b"=:;{}[]()<>\"'"

# Two padding lines stop a token's context features from reaching into adjacent texts.
_TEXT_SEPARATOR = b"\n_\n_\n"
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _classify_byte(byte: int) -> int:
    char_classes = (
        ("abcdef", HEX_LETTER),
        (string.ascii_lowercase, LOWER),
        (string.ascii_uppercase, UPPER),
        (string.digits, DIGIT),
        ("_+/-", JOINER),
        (" \t\r\f\v", 0),
    )
    default = MARK if byte < 128 else FOREIGN
    return next((kind for chars, kind in char_classes if chr(byte) in chars), default)


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


class TokenizedBatch:
    """Texts tokenized into words (letters, digits and `_+/-`), punctuation marks and newlines.

    `starts` and `ends` are byte offsets into the concatenated texts, which begin at `text_starts`.
    `owners` holds each token's text index, and `is_real` is false for the padding between texts.
    """

    def __init__(self, texts: Sequence[bytes]):
        self._data = _TEXT_SEPARATOR.join([b" ", *texts, b"    "])
        self._kinds = kinds = np.frombuffer(
            self._data.translate(_BYTE_CLASSES), np.uint8
        )
        is_punct = kinds == MARK
        in_word = (kinds != 0) & ~is_punct
        self.starts = np.flatnonzero(is_punct[1:] | (in_word[1:] & ~in_word[:-1])) + 1
        self.ends = np.flatnonzero(is_punct[:-1] | (in_word[:-1] & ~in_word[1:])) + 1
        text_lengths = np.array([len(text) for text in texts])
        self.text_starts = (
            np.cumsum(text_lengths + len(_TEXT_SEPARATOR)) - text_lengths + 1
        )
        first_token_indices = np.searchsorted(self.starts, self.text_starts[1:])
        token_counts = np.diff(first_token_indices, prepend=0, append=len(self.starts))
        self.owners = np.repeat(np.arange(len(texts)), token_counts)
        offsets = self.starts - self.text_starts[self.owners]
        self.is_real = (offsets >= 0) & (offsets < text_lengths[self.owners])

    def features(self) -> Iterator[np.ndarray]:
        """Yield the hashed token features, one array per feature template."""
        for values in self._templates():
            yield (values.astype(np.uint32) * _HASH_MULTIPLIER) >> np.uint32(
                32 - VALUE_BITS
            )

    def _templates(self) -> Iterator[np.ndarray]:
        lengths = self.ends - self.starts
        length_bin = np.searchsorted(LENGTH_BINS, np.arange(65)).astype(np.uint32)[
            lengths.clip(0, 64)
        ]
        kinds = np.bitwise_or.reduceat(self._kinds, self.starts)
        prefix, suffix = self._affixes(lengths)
        shape = np.where(kinds == MARK, prefix << 11, kinds + (length_bin << 7))
        is_adjacent = self.starts == np.roll(self.ends, 1)
        # Random strings switch between lowercase, uppercase and digits far more often than words.
        cases = self._kinds & (UPPER | DIGIT)
        transitions = np.add.reduceat(
            cases[:-1] != cases[1:], self.starts, dtype=np.uint32
        )
        transition_rate = (8 * transitions / lengths).astype(np.uint32)
        yield from (
            shape,
            length_bin,
            16 * transition_rate + length_bin,
            128 * transition_rate + kinds,
        )
        yield from (prefix, prefix & 0xFFFFFF, suffix)
        yield 2 * np.roll(shape, 1) + is_adjacent
        yield np.roll(2 * shape + is_adjacent, -1)
        yield from (np.roll(shape, 2), np.roll(shape, -2))
        word_indices = np.flatnonzero(kinds != MARK)
        words_before = np.cumsum(kinds != MARK) - (kinds != MARK)
        prev_word, prev2_word = (
            suffix[word_indices][words_before - lag] for lag in (1, 2)
        )
        yield from (prev_word, prev2_word, prev2_word + _HASH_MULTIPLIER * prev_word)
        yield from (
            word + _HASH_MULTIPLIER * np.roll(suffix, 1)
            for word in (prev_word, prev2_word)
        )
        yield from (
            word + _HASH_MULTIPLIER * (kinds & DIGIT)
            for word in (prev_word, prev2_word)
        )
        yield 16 * self._text_kinds(kinds, prefix)[self.owners] + length_bin

    def _affixes(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's four-byte prefix and lowercased four-byte suffix as integers."""
        byte_windows = np.ndarray(len(self._data) - 3, "<u4", self._data, strides=1)
        affix_lengths = np.minimum(lengths, 4)
        mask = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)[
            affix_lengths
        ]
        return (
            byte_windows[self.starts] & mask,
            (byte_windows[self.ends - affix_lengths] | 0x20202020) & mask,
        )

    def _text_kinds(self, kinds: np.ndarray, prefix: np.ndarray) -> np.ndarray:
        """Bucket each text by how much it resembles code or config, and by its token count."""
        punct_indices = np.flatnonzero(kinds == MARK)
        code_indices = punct_indices[
            np.isin(prefix[punct_indices], list(CODE_PUNCTUATION))
        ]
        token_counts = np.bincount(
            self.owners[self.is_real], minlength=len(self.text_starts)
        )
        code_ratio = np.bincount(
            self.owners[code_indices], minlength=len(token_counts)
        ) / token_counts.clip(1)
        return 2 * np.searchsorted(CODE_RATIO_BINS, code_ratio) + np.searchsorted(
            TOKEN_COUNT_BINS, token_counts
        )
