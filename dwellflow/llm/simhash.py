"""Near-duplicate detection using SimHash fingerprints and Golay-code LSH keys.

Fingerprints are deduplicated before matching, and matching never shuffles the document text.
The resulting groups are identical to those from an all-pairs comparison of the fingerprints.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dwellflow.llm.batches import apply_chunked_udf, small_arrow_batches
from dwellflow.llm.corpus import (
    document_join_keys,
    null_safe_semi_join,
    null_safe_anti_join,
    sanitize_text,
)
from dwellflow.llm.golay import compute_lsh_keys
from dwellflow.operators.components import connected_components
from dwellflow.operators.joins import broadcast_if_small, join_back
from dwellflow.sources.scratch import ScratchFolder, materialize

FINGERPRINT_BITS = 64
SHINGLE_SEED = 42
_SHINGLE_BATCH_SIZE = 65_536


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings. Texts are near-duplicates if their fingerprints differ in at most ``max_distance`` bits.

    ``crowd_size`` is the largest LSH bucket that is compared pairwise. It only affects performance.
    """

    shingle_words: int = 3
    max_distance: int = 2
    crowd_size: int = 256

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance <= 4:
            raise ValueError(
                f"shingles need a word at least, and the distance must be 0 to 4 bits: {self}"
            )


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash of a text: the bits set in over half of its shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id, component_size) for every row of ``docs``.

    Groups are the connected components of the near-duplicate graph. A component's id is its minimum
    ``doc_id``, or null if all its ids are null. Null and blank texts have fingerprint 0, so they share a
    component. Long texts are not truncated. Duplicate rows are preserved and count towards the size.
    Other columns are ignored, and empty input returns no rows.
    """
    with ScratchFolder(docs.sparkSession, "simhash") as scratch:
        members = _members(docs, config, scratch)
        component_id = F.col("first.doc_id").alias("component_id")
        return materialize(
            members.select("doc_id", "fingerprint", component_id, "component_size")
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row from each of the ``near_duplicate_groups``, preserving all columns.

    The row with the lowest ``doc_id`` is kept, with nulls sorted last. Ties are broken by text hash.
    Among rows with the same id and text, an arbitrary one is kept.
    """
    join_keys = document_join_keys()
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (
        F.col("text_hash") == F.col("first.text_hash")
    )
    with ScratchFolder(docs.sparkSession, "simhash") as scratch:
        duplicates = materialize(
            _members(docs, config, scratch).filter(F.col("component_size") > 1), scratch
        )
        key_counts = duplicates.groupBy(*join_keys, is_first.alias("stays")).count()
        is_repeated = F.col("count") > 1
        keys_to_drop = broadcast_if_small(
            key_counts.filter(~F.col("stays") | is_repeated).select(*join_keys)
        )
        keys_to_dedupe = broadcast_if_small(
            key_counts.filter(F.col("stays") & is_repeated).select(*join_keys)
        )
    deduplicated = null_safe_semi_join(docs, keys_to_dedupe, join_keys).dropDuplicates(
        ["doc_id", "text"]
    )
    return null_safe_anti_join(docs, keys_to_drop, join_keys).union(deduplicated)


def link_fingerprints(
    fingerprints: DataFrame, config: SimHashConfig, scratch: ScratchFolder
) -> DataFrame:
    """Return enough edges between near-duplicate ``fingerprint`` values to connect every near-duplicate pair."""
    lsh_key = F.explode_outer(
        F.array_distinct(_lsh_keys(F.col("fingerprint"), config.max_distance))
    )
    bucketed = materialize(
        fingerprints.select("fingerprint").distinct().withColumn("key", lsh_key),
        scratch,
    )
    bucket_sizes = (
        bucketed.groupBy("key")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    candidates = materialize(join_back(bucketed, bucket_sizes, "key"), scratch)

    is_large_bucket = F.col("size") > config.crowd_size
    small_buckets = candidates.filter(~is_large_bucket).select("key", "fingerprint")
    left, right = F.col("fingerprint"), F.col("other")
    verified_pairs = small_buckets.join(
        small_buckets.toDF("key", "other"), "key"
    ).filter(
        (left < right) & (F.bit_count(left.bitwiseXOR(right)) <= config.max_distance)
    )
    large_bucket_members = (
        candidates.filter(is_large_bucket).select("fingerprint").distinct()
    )
    return verified_pairs.select(left, right).union(
        _link_by_midpoint(large_bucket_members, config.max_distance)
    )


def _link_by_midpoint(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link near-duplicate fingerprints at linear cost, avoiding pairwise comparison.

    Two fingerprints match if and only if some 64-bit midpoint is within half the maximum Hamming distance
    of both. All fingerprints that share a midpoint are linked to one hub among them. For an odd distance,
    the radius is rounded down for the hub and up for the others.
    """
    radius = (max_distance + 1) // 2
    bit_flips = (
        bits
        for count in range(radius + 1)
        for bits in combinations(range(FINGERPRINT_BITS), count)
    )
    masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_flips], np.uint64
    ).view(np.int64)
    midpoints = fingerprints.withColumn("mask", F.explode(F.lit(masks)))
    midpoints = midpoints.withColumn(
        "midpoint", F.col("fingerprint").bitwiseXOR(F.col("mask"))
    )
    hub = F.min(F.when(F.bit_count("mask") <= max_distance // 2, F.col("fingerprint")))
    hubs = (
        midpoints.groupBy("midpoint")
        .agg(F.when(F.count("*") > 1, hub).alias("hub"))
        .dropna()
    )
    return join_back(midpoints, hubs, "midpoint").select("fingerprint", "hub")


def _members(
    docs: DataFrame, config: SimHashConfig, scratch: ScratchFolder
) -> DataFrame:
    """Return each row's join keys and fingerprint, with its component's size and lowest join keys (``first``)."""
    join_keys = document_join_keys()

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(text, config.shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    fingerprint = apply_chunked_udf(
        compute_fingerprints, sanitize_text().cast("binary"), "long"
    )
    with small_arrow_batches(docs.sparkSession):
        hashed = materialize(
            docs.select(*join_keys.values(), fingerprint).toDF(
                *join_keys, "fingerprint"
            ),
            scratch,
        )
    roots = connected_components(
        link_fingerprints(hashed, config, scratch), scratch
    ).toDF("fingerprint", "root")
    with_roots = hashed.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    components = with_roots.groupBy("root").agg(
        F.min(F.struct(F.isnull("doc_id").alias("lacks_id"), *join_keys)).alias(
            "first"
        ),
        F.count("*").alias("component_size"),
    )
    return join_back(with_roots, components, "root")


def _lsh_keys(fingerprint: Column, max_distance: int) -> Column:
    def compute_batch_keys(fingerprints: pa.Array) -> pa.Array:
        keys = compute_lsh_keys(fingerprints.to_numpy(), max_distance)
        return pa.FixedSizeListArray.from_arrays(keys.ravel(), keys.shape[1]).cast(
            pa.list_(pa.int64())
        )

    return F.arrow_udf(compute_batch_keys, "array<long>")(fingerprint)
