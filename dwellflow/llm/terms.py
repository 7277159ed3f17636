"""Corpus term counts and per-document sums of term values.

Joining every document's terms to the full term table would shuffle several times the corpus size, heavily
skewed towards a few common words. Instead, the most frequent terms are broadcast, up to a size limit, and
only rare terms go through a shuffle join. The size limit does not affect the sums.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellflow.llm.batches import apply_chunked_udf, lengths_to_offsets, rechunk
from dwellflow.llm.corpus import sanitize_text
from dwellflow.sources.scratch import ScratchFolder, materialize

# Maps an array of texts to a list of terms per text.
Splitter = Callable[[pa.Array], pa.ListArray]

COMMON_TERM_BYTES = 12 * 1024 * 1024
_TERM_OVERHEAD_BYTES = 12
_PARTIAL_SUMS_SCHEMA = "struct<n_terms long, n_found long, total double, rare array<struct<term string, frequency long>>>"


def count_terms(docs: DataFrame, split: Splitter) -> DataFrame:
    """Return (term, count) for every distinct term in the texts of ``docs``."""

    def count_partition_terms(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for texts in rechunk(batch.column(0) for batch in batches):
            yield pa.record_batch(
                split(texts).flatten().value_counts().flatten(), ["term", "count"]
            )

    partial_counts = docs.select(sanitize_text()).mapInArrow(
        count_partition_terms, "term string, count long"
    )
    return partial_counts.groupBy("term").agg(F.sum("count").alias("count"))


def sum_term_values(
    docs: DataFrame,
    split: Splitter,
    term_values: DataFrame,
    scratch: ScratchFolder,
    common_bytes: int = COMMON_TERM_BYTES,
) -> DataFrame:
    """Replace each row's ``text`` with aggregates over its terms, counting every occurrence.

    ``term_values`` must be materialized, with one (term, count, value) row per term. The aggregates are ``n_terms``,
    ``n_found`` (terms in ``term_values``) and ``total`` (the sum of their values). The result reads from ``scratch``.
    """
    common_terms = docs.sparkSession.sparkContext.broadcast(
        _collect_top_terms(term_values, common_bytes)
    )
    sums = apply_chunked_udf(
        lambda texts: _compute_partial_sums(split(texts), common_terms.value),
        sanitize_text(),
        _PARTIAL_SUMS_SCHEMA,
    )
    other_cols = [name for name in docs.columns if name != "text"]
    # Materialize the row ids with the rows so that a task retry cannot change them.
    partial_sums = materialize(
        docs.select(
            *other_cols,
            sums.alias("sums"),
            F.monotonically_increasing_id().alias("row"),
        ),
        scratch,
    )
    common_terms.destroy()
    rare_sums = (
        partial_sums.select("row", F.inline("sums.rare"))
        .join(term_values.select("term", "value").hint("merge"), "term")
        .groupBy("row")
        .agg(
            F.sum("frequency").alias("n_found"),
            F.sum(F.col("frequency") * F.col("value")).alias("total"),
        )
    )
    total_cols = (
        (F.col("sums")[name] + F.zeroifnull(name)).alias(name)
        for name in ("n_found", "total")
    )
    return partial_sums.join(rare_sums, "row", "left").select(
        *other_cols, "sums.n_terms", *total_cols
    )


def _collect_top_terms(term_values: DataFrame, limit_bytes: int) -> pa.Table:
    """Collect (term, value) for the most frequent terms whose measured total size fits within ``limit_bytes``."""
    count_bin = F.floor(4 * F.log2("count"))
    sizes = (
        term_values.groupBy(count_bin)
        .agg(F.sum(F.octet_length("term") + _TERM_OVERHEAD_BYTES))
        .collect()
    )
    top_bins = [
        cutoff
        for cutoff, _ in sizes
        if sum(size for bin_id, size in sizes if bin_id >= cutoff) <= limit_bytes
    ]
    return (
        term_values.filter(count_bin.isin(top_bins))
        .select("term", F.col("value").cast("double"))
        .toArrow()
        .combine_chunks()
    )


def _compute_partial_sums(
    terms: pa.ListArray, common_terms: pa.Table
) -> pa.StructArray:
    """Return each text's sums over ``common_terms`` and the frequencies of its remaining (rare) terms."""
    n_terms = terms.value_lengths().to_numpy().astype(np.int64)
    encoded = terms.flatten().dictionary_encode()
    packed_keys = (
        np.repeat(np.arange(len(terms)) << 32, n_terms) | encoded.indices.to_numpy()
    )
    packed_keys, frequency = np.unique(packed_keys, return_counts=True)
    text_idx = packed_keys >> 32
    term_idx = packed_keys & 0xFFFF_FFFF

    common_idx = pc.index_in(common_terms["term"], encoded.dictionary)
    value_lookup = np.full(len(encoded.dictionary), np.nan)
    value_lookup[common_idx.drop_null().to_numpy()] = (
        common_terms["value"].filter(common_idx.is_valid()).to_numpy()
    )
    value = value_lookup[term_idx]
    is_rare = np.isnan(value)

    def sum_common_by_text(weights: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx, np.where(is_rare, 0, weights), len(terms)).astype(
            np.float64
        )

    rare_terms = encoded.dictionary.take(term_idx[is_rare])
    rare_counts = pa.StructArray.from_arrays(
        [rare_terms, frequency[is_rare]], ["term", "frequency"]
    )
    columns = {
        "n_terms": n_terms,
        "n_found": sum_common_by_text(frequency).astype(np.int64),
        "total": sum_common_by_text(frequency * value),
        "rare": pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(text_idx[is_rare], minlength=len(terms))),
            rare_counts,
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
