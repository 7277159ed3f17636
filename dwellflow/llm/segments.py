"""Vectorised candidate span generation and span-level feature extraction for batches of texts.

A token is a run of letters, a run of digits or any other single non-space character. A candidate is a span of up
to ``max_tokens`` tokens on one line that contains a digit or an at sign and does not start or end inside a word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from dwellflow.llm.batches import code_points, lengths_to_offsets, concat_ranges
from dwellflow.llm.pii_patterns import CARD_DIGITS

FEATURE_BITS = 16
# Fibonacci hashing: multiplying by an odd number near 2^64 / golden ratio mixes a value into the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E37_79B9_7F4A_7C15)
_LETTERS, _DIGITS, _SPACE, _LINE_END = map(ord, "a9 \n")
# Non-ASCII characters are clipped to the last entry of the lookup table and treated as letters.
_CHAR_CLASSES = np.array(
    [
        _LETTERS if chr(code).isalpha() else _DIGITS if chr(code).isdigit() else code
        for code in range(128)
    ]
    + [_LETTERS],
    np.uint8,
)
_CHAR_CLASSES[:_SPACE] = _LINE_END
# Texts are separated by newlines so that a candidate's context tokens never come from another text.
_TEXT_PADDING = "\n\n"
_START_BATCH_SIZE = 8192


class CandidateSpans(NamedTuple):
    """Candidate spans as ``first`` and ``last`` token indices, with one row of hashed ``features`` each."""

    first: np.ndarray
    last: np.ndarray
    features: np.ndarray


class TokenBatch:
    """The tokens of concatenated texts, as arrays with one entry per token. ``origins`` holds each text's offset."""

    def __init__(self, texts: Sequence[str]) -> None:
        self.origins = len(_TEXT_PADDING) + lengths_to_offsets(
            np.array([len(text) + len(_TEXT_PADDING) for text in texts], int)
        )
        codes = code_points(_TEXT_PADDING + _TEXT_PADDING.join(texts) + _TEXT_PADDING)
        char_classes = _CHAR_CLASSES.take(codes, mode="clip")
        continues_run = (char_classes[1:] == char_classes[:-1]) & (
            (char_classes[1:] == _LETTERS) | (char_classes[1:] == _DIGITS)
        )
        starts = np.flatnonzero(np.append(True, ~continues_run))
        lengths = np.diff(starts, append=len(codes))
        word_hashes = np.add.reduceat(
            _hash(codes | 0x20, concat_ranges(0, lengths)), starts
        )

        is_token = char_classes[starts] != _SPACE
        self.start = starts[is_token]
        self.end = (starts + lengths)[is_token]
        self.kind = char_classes[self.start]
        self.word = word_hashes[is_token]
        self.after_space = char_classes[self.start - 1] == _SPACE
        self.digits = np.where(self.kind == _DIGITS, lengths[is_token], 0)
        three_digit_value = sum(
            (codes.take(self.start + k, mode="clip") - ord("0")) * 10 ** (2 - k)
            for k in range(3)
        )
        self.exceeds_byte = (self.digits > 3) | (
            (self.digits == 3) & (three_digit_value > 255)
        )

        # Two prefix sums of Luhn-weighted digits: one doubles the even positions, the other the odd positions.
        digit_values = codes[char_classes == _DIGITS] - ord("0")
        doubled = sum(np.divmod(2 * digit_values, 10))
        parity = np.arange(len(digit_values)) % 2
        self._luhn_sums = np.stack(
            [
                lengths_to_offsets(
                    np.where(parity == doubled_parity, doubled, digit_values)
                )
                for doubled_parity in (0, 1)
            ]
        )
        self._digits_before = lengths_to_offsets(self.digits)

    def covering(
        self, text_idx: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the first and last tokens that overlap each character span."""
        text_offset = self.origins[text_idx]
        return (
            np.searchsorted(self.end, text_offset + start, side="right"),
            np.searchsorted(self.start, text_offset + end) - 1,
        )

    def text_of(self, token_idx: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each token."""
        return np.searchsorted(self.origins, self.start[token_idx], side="right") - 1

    def is_card_number(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return whether each span's digits, ignoring other characters, have a valid card length and Luhn checksum."""
        start = self._digits_before[first]
        end = self._digits_before[last + 1]
        checksum = self._luhn_sums[end % 2, end] - self._luhn_sums[end % 2, start]
        return np.isin(end - start, CARD_DIGITS) & (checksum % 10 == 0)

    def candidates(
        self, max_tokens: int, excluded: np.ndarray
    ) -> Iterator[CandidateSpans]:
        """Yield all candidate spans that contain no ``excluded`` token, in order and in bounded batches."""
        is_blocked = self.kind == _LINE_END
        is_blocked[excluded] = True
        is_alnum = (self.kind == _LETTERS) | (self.kind == _DIGITS)
        is_mid_word = is_alnum & np.roll(is_alnum, 1) & ~self.after_space
        blocked_cumsum = lengths_to_offsets(is_blocked)
        anchor_cumsum = lengths_to_offsets(
            (self.kind == _DIGITS) | (self.kind == ord("@"))
        )
        token_stats = (
            self.digits,
            self.exceeds_byte,
            self.after_space,
            *(self.kind == ord(char) for char in "a@."),
        )
        stat_cumsums = np.stack([lengths_to_offsets(values) for values in token_stats])

        has_anchor_in_window = (
            anchor_cumsum.take(np.arange(len(is_blocked)) + max_tokens, mode="clip")
            > anchor_cumsum[:-1]
        )
        valid_starts = np.flatnonzero(has_anchor_in_window & ~is_blocked & ~is_mid_word)
        for start_batch in np.split(
            valid_starts, range(_START_BATCH_SIZE, len(valid_starts), _START_BATCH_SIZE)
        ):
            first = start_batch[:, None]
            last_grid = np.minimum(
                first + np.arange(max_tokens), len(is_blocked) - len(_TEXT_PADDING)
            )
            is_valid = (
                (blocked_cumsum[last_grid + 1] == blocked_cumsum[first])
                & (anchor_cumsum[last_grid + 1] > anchor_cumsum[first])
                & ~is_mid_word[last_grid + 1]
            )
            coarse_hashes = _hash(
                self.kind[last_grid],
                self.after_space[last_grid] & (last_grid > first),
                last_grid - first,
            )
            shapes = (
                hashes.cumsum(axis=1)[is_valid]
                for hashes in (
                    coarse_hashes,
                    _hash(coarse_hashes, self.digits[last_grid]),
                )
            )
            first = np.broadcast_to(first, is_valid.shape)[is_valid]
            last = last_grid[is_valid]
            counts = stat_cumsums[:, last + 1] - stat_cumsums[:, first]
            yield CandidateSpans(
                first, last, self._features(first, last, *shapes, counts)
            )

    def _features(
        self,
        first: np.ndarray,
        last: np.ndarray,
        coarse_shape: np.ndarray,
        fine_shape: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Hash span features. ``coarse_shape`` encodes token classes and spacing; ``fine_shape`` adds digit counts."""
        token_class = self.kind
        after_space = self.after_space
        num_digits, num_over_255, num_spaces, num_words, num_at_signs, num_dots = counts
        num_digits = num_digits.clip(max=24)
        num_spaces = num_spaces - after_space[first]
        prev_word = np.where(
            token_class[first - 1] == _LETTERS,
            self.word[first - 1],
            self.word[first - 2],
        )
        is_card_number = self.is_card_number(first, last)
        features = (
            (num_digits * 0,),
            (fine_shape,),
            (coarse_shape,),
            (coarse_shape, num_digits),
            (coarse_shape, num_over_255 > 0),
            (coarse_shape, is_card_number),
            (fine_shape, is_card_number),
            (num_digits, num_words > 0, num_at_signs),
            (num_digits, num_words > 0, token_class[first], token_class[last]),
            (num_words.clip(max=3), num_at_signs, num_spaces > 0),
            (num_at_signs, num_dots, num_spaces),
            (token_class[first], token_class[last], num_at_signs),
            (token_class[first], after_space[first], token_class[first - 1]),
            (token_class[last], after_space[last + 1], token_class[last + 1]),
            (
                after_space[first],
                token_class[first - 1],
                after_space[first - 1],
                token_class[first - 2],
            ),
            (
                after_space[last + 1],
                token_class[last + 1],
                after_space[last + 2],
                token_class[last + 2],
            ),
            (prev_word, num_words > 0, num_digits > 6),
            (prev_word, coarse_shape),
        )
        hashes = [
            _hash(np.full(len(first), template_id), *parts)
            for template_id, parts in enumerate(features, 1)
        ]
        return (np.stack(hashes, axis=1) >> np.uint64(64 - FEATURE_BITS)).astype(
            np.int32
        )


def _hash(*parts: np.ndarray) -> np.ndarray:
    acc = np.uint64(0)
    for part in parts:
        acc = (acc + part.astype(np.uint64) + np.uint64(1)) * _HASH_MULTIPLIER
        acc ^= acc >> np.uint64(32)
    return acc
