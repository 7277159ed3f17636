"""Word splitting and subword encoding for the language models."""

from __future__ import annotations

import base64
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from dwellflow.llm.batches import lengths_to_offsets, concat_ranges

END_OF_TEXT = ""
# BPE encodes each word with its leading space. Very long words are split into chunks to bound the cost.
_TEXT_CHUNK_PATTERN = r" [^ ]{0,64}|[^ ]{1,64}"


def split_words(texts: pa.Array) -> pa.ListArray:
    """ASCII-lowercase each text, split it on ASCII whitespace and append ``END_OF_TEXT``."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    terminated = pc.binary_join_element_wise(pc.ascii_lower(texts), empty, space)
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))


class SubwordVocabulary:
    """A byte-level BPE vocabulary loaded from a ``tiktoken`` rank file, plus an end-of-text id (``end``)."""

    def __init__(self, ranks_path: str | Path) -> None:
        lines = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
        ranks = {base64.b64decode(subword): int(rank) for subword, rank in lines}
        self.end = max(ranks.values()) + 1
        self.size = self.end + 1
        self.id_type = np.min_scalar_type(self.size)
        self.begins_word = np.zeros(self.size, bool)
        self.begins_word[
            [rank for subword, rank in ranks.items() if subword.startswith(b" ")]
        ] = True
        self._encoding = tiktoken.Encoding(
            "words",
            pat_str=_TEXT_CHUNK_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text's ``split_words`` as subword ids, serialised as the bytes of an ``id_type`` array."""
        words = split_words(texts)
        encoded = words.flatten().dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = self._encoding.encode_to_numpy(
            " " + " ".join(distinct_words), disallowed_special=()
        ).astype(self.id_type)
        word_starts = np.flatnonzero(self.begins_word[ids])
        ids[word_starts[encoded.dictionary.index(END_OF_TEXT).as_py()]] = self.end

        word_indices = encoded.indices.to_numpy()
        lengths = np.diff(word_starts, append=len(ids))[word_indices]
        text_ends = lengths_to_offsets(lengths)[words.offsets.to_numpy()[1:-1]]
        ids_by_text = np.split(
            ids[concat_ranges(word_starts[word_indices], lengths)], text_ends
        )
        return pa.array([text_ids.tobytes() for text_ids in ids_by_text], pa.binary())
