"""Vectorised pre-tokenization for a byte-level BPE tokenizer.

A pre-token is a run of letters, numbers or symbols, including its leading space, or a run of whitespace.
Subword pieces never cross pre-token boundaries, so a text's piece count is the sum over its pre-tokens.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from dwellflow.llm.batches import split_into_chunks, code_points, lengths_to_offsets

# A sample letter, number and symbol. A character's class is the index of the sample it forms one pre-token with.
_SAMPLE_CHARS = "a1!"
_LETTER = 0
_WHITE_SPACE = len(_SAMPLE_CHARS)
_NOT_MET = len(_SAMPLE_CHARS) + 1
# Splitting allocates several values per character, so it uses smaller chunks than the downstream steps.
_SPLIT_CHUNK_BYTES = 512 * 1024


class PreTokenizer:
    """A ``Splitter`` that only splits at boundaries where the tokenizer also splits.

    Text following an apostrophe or surrounding one of the ``special_strings`` stays in a single term, for the
    tokenizer to split by its own rules. Character classes also come from the tokenizer, which avoids Unicode
    version mismatches.
    """

    def __init__(self, special_strings: Sequence[str] = ()) -> None:
        self._special_strings = special_strings
        self._kinds = np.empty(0, np.uint8)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        return pa.concat_arrays(
            [
                self._split(chunk)
                for chunk in split_into_chunks(texts, _SPLIT_CHUNK_BYTES)
            ]
        )

    def _split(self, texts: pa.Array) -> pa.ListArray:
        strings = texts.to_pylist()
        joined_text = "".join(strings)
        text_offsets = lengths_to_offsets(np.array([len(text) for text in strings]))
        term_starts = np.flatnonzero(self._cuts(joined_text, text_offsets))
        utf8_bytes = joined_text.encode()
        char_byte_offsets = np.flatnonzero(
            np.append(np.frombuffer(utf8_bytes, np.uint8) & 0xC0 != 0x80, True)
        )
        offsets_buffer = pa.py_buffer(char_byte_offsets[term_starts])
        terms = pa.LargeStringArray.from_buffers(
            len(term_starts) - 1, offsets_buffer, pa.py_buffer(utf8_bytes)
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(term_starts, text_offsets), terms.cast(texts.type)
        )

    def _cuts(self, joined_text: str, text_offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the characters in ``joined_text`` that start a term, plus a final True for its end."""
        codes = code_points(joined_text)
        char_classes = self._kinds_of(codes)
        is_boundary = np.zeros(len(codes) + 1, bool)
        attaches_to_next = (codes[:-1] == ord(" ")) | (
            (codes[:-1] == ord("'")) & (char_classes[1:] == _LETTER)
        )
        is_boundary[1:-1] = (char_classes[1:] != char_classes[:-1]) & ~attaches_to_next
        # Split off the last character of a whitespace run, unless the run ends the text.
        is_inner_non_space = np.append(char_classes != _WHITE_SPACE, False)
        is_inner_non_space[text_offsets] = False
        is_boundary[:-1] |= (char_classes == _WHITE_SPACE) & is_inner_non_space[1:]
        for special_string in self._special_strings:
            start = joined_text.find(special_string)
            while start >= 0:
                is_boundary[max(start - 1, 0) : start + len(special_string)] = False
                start = joined_text.find(special_string, start + 1)
        is_boundary[text_offsets] = True
        return is_boundary

    def _kinds_of(self, codes: np.ndarray) -> np.ndarray:
        pad_width = int(codes.max(initial=0)) + 1 - len(self._kinds)
        self._kinds = np.pad(
            self._kinds, (0, max(pad_width, 0)), constant_values=_NOT_MET
        )
        char_classes = self._kinds.take(codes)
        uncached_codes = np.unique(codes[char_classes == _NOT_MET]).tolist()
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code in uncached_codes:
            class_matches = [
                len(pre_tokenize(sample + chr(code))) == 1 for sample in _SAMPLE_CHARS
            ]
            self._kinds[code] = (
                class_matches.index(True) if any(class_matches) else _WHITE_SPACE
            )
        return self._kinds.take(codes) if uncached_codes else char_classes
