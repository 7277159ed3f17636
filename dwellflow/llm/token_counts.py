"""Exact token counts without tokenizing the corpus.

Each distinct pre-token of the corpus is cut into pieces once. A document's count is the sum, over its
pre-tokens, of frequency times pieces; its token ids never exist.
"""

from __future__ import annotations

import json
import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dwellflow.llm.batches import small_arrow_batches
from dwellflow.llm.pretokens import PreTokenizer
from dwellflow.llm.terms import COMMON_TERM_BYTES, count_terms, sum_term_values
from dwellflow.sources.scratch import ScratchFolder, materialize


def count_tokens(
    docs: DataFrame, tokenizer_path: str | Path, common_bytes: int = COMMON_TERM_BYTES
) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row of ``docs``, also where ids are null or repeated.

    ``tokenizer_path`` is a byte-level BPE tokenizer in the JSON format of the ``tokenizers`` library, and the count
    is the one that library gives: nothing is added, truncated or padded, and a special string in a text is one token.
    A null text is empty, and a long one counts whole. Other columns are ignored, and an empty table gives no rows.
    ``common_bytes`` bounds what is sent to every task, and does not affect the result.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    split = PreTokenizer(_special_strings(json.loads(definition)))
    texts = docs.select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        "text",
    )
    with ScratchFolder(
        docs.sparkSession, "token-counts"
    ) as scratch, small_arrow_batches(docs.sparkSession):
        pieces = _with_subword_counts(
            count_terms(texts, split), Tokenizer.from_str(definition), scratch
        )
        sums = sum_term_values(texts, split, pieces, scratch, common_bytes)
        return materialize(
            sums.select(
                "doc_id", "n_bytes", F.col("total").cast("long").alias("n_tokens")
            )
        )


def _special_strings(definition: dict) -> list[str]:
    """The strings that the tokenizer takes whole. Refuses a tokenizer that cuts texts in any other way."""
    cutting = definition["pre_tokenizer"] or {}
    added = definition["added_tokens"]
    is_byte_level = cutting.get("type") == "ByteLevel" and cutting.get(
        "use_regex", True
    )
    looks_around = any(
        token[option]
        for token in added
        for option in ("lstrip", "rstrip", "single_word")
    )
    if (
        not is_byte_level
        or cutting["add_prefix_space"]
        or definition["normalizer"]
        or looks_around
    ):
        raise ValueError(
            "only byte-level BPE tokenizers that take the text as it stands can be counted by pre-token"
        )
    return [token["content"] for token in added]


def _with_subword_counts(
    terms: DataFrame, tokenizer: Tokenizer, scratch: ScratchFolder
) -> DataFrame:
    """Store the ``terms`` with their number of pieces as ``value``. Each worker loads the tokenizer once."""
    tokenizer.no_truncation()
    tokenizer.no_padding()
    shared = terms.sparkSession.sparkContext.broadcast(tokenizer)

    def count_pieces(batch: pa.Array) -> pa.Array:
        # A task has one core, but the library would start a thread for each core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = shared.value.encode_batch_fast(
            batch.to_numpy(False).tolist(), add_special_tokens=False
        )
        return pa.array(list(map(len, encodings)), pa.int32())

    counted = materialize(
        terms.withColumn("value", F.arrow_udf(count_pieces, "int")("term")), scratch
    )
    shared.destroy()
    return counted
