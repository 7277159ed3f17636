from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from dwellflow.llm import golay, queries
from dwellflow.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from dwellflow.sources.scratch import ScratchFolder
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    prose,
    with_extra_columns,
    write_corpus,
)
from tests.support import sort_rows, rows


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def components(nodes: set[int], edges: list[tuple]) -> dict[int, frozenset]:
    groups = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in groups[src]:
            merged = groups[src] | groups[dst]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def brute_force_components(nodes: set[int], max_distance: int) -> dict[int, frozenset]:
    return components(
        nodes,
        [pair for pair in combinations(nodes, 2) if distance(*pair) <= max_distance],
    )


def test_words_within_hamming_distance_two_share_a_nearby_codeword():
    """The property is invariant under adding a codeword, so checking one word per syndrome covers all words."""
    words = np.arange(1 << golay.CHECK_BITS)
    indices = golay.nearby_codeword_indices(words)
    for bits in (*combinations(range(23), 1), *combinations(range(23), 2)):
        neighbor_indices = golay.nearby_codeword_indices(
            words ^ sum(1 << bit for bit in bits)
        )
        assert (
            (indices[:, :, None] == neighbor_indices[:, None, :]).any(axis=(1, 2)).all()
        )


@pytest.mark.parametrize("max_distance", range(5))
def test_lsh_keys_have_full_recall_and_low_false_positive_rate(max_distance):
    rng = np.random.default_rng(max_distance)
    fingerprints = rng.integers(-(2**63), 2**63, 8000)
    flip_masks = np.bitwise_or.reduce(
        1 << rng.integers(0, 64, (8000, max_distance)), axis=1
    )
    keys, neighbor_keys = (
        golay.compute_lsh_keys(values, max_distance)
        for values in (fingerprints, fingerprints ^ flip_masks)
    )
    assert (keys[:, :, None] == neighbor_keys[:, None, :]).any(axis=(1, 2)).all()
    assert (keys[1:, :, None] == keys[:-1, None, :]).any(axis=(1, 2)).mean() < 0.002


@pytest.mark.parametrize(
    ("max_distance", "crowd_size"), [(2, 256), (2, 4), (1, 1), (3, 6)]
)
def test_connected_components_match_brute_force(
    spark, frames, max_distance, crowd_size
):
    rng = random.Random(max_distance)
    centers = [rng.randrange(-(2**63), 2**63) for _ in range(3)]
    masks = [1 << bit for bit in range(0, 63, 4)] + [-(2**63)]
    nodes = {
        center ^ sum(rng.sample(masks, rng.randint(0, 6)))
        for center in centers
        for _ in range(60)
    }
    with ScratchFolder(spark, "test") as scratch:
        fingerprints_df = frames.of([(node,) for node in nodes], "fingerprint long")
        edges = rows(
            link_fingerprints(
                fingerprints_df, SimHashConfig(3, max_distance, crowd_size), scratch
            )
        )
    assert all(distance(*edge) <= max_distance for edge in edges)
    assert components(nodes, edges) == brute_force_components(nodes, max_distance)


def test_fingerprints_and_components_match_reference(spark, tmp_path):
    near_duplicates = [
        (doc_id, f"{prose(1, 600)} {prose(doc_id, doc_id % 9)}")
        for doc_id in range(10, 50)
    ]
    docs = [
        *near_duplicates,
        (1, "One"),
        (2, "oNE\n"),
        (3, "one two"),
        (4, "É"),
        (5, "é"),
        *EDGE_CASE_DOCS,
    ]
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in docs]
    groups = brute_force_components({fingerprint for _, fingerprint in fingerprints}, 2)

    def build_expected_row(doc_id: int | None, fingerprint: int) -> tuple:
        member_ids = [
            other_id
            for other_id, other_fingerprint in fingerprints
            if other_fingerprint in groups[fingerprint]
        ]
        return (
            doc_id,
            f"{fingerprint:016x}",
            min(set(member_ids) - {None}, default=None),
            len(member_ids),
        )

    actual = rows(
        queries.near_duplicate_components(
            spark, write_corpus(tmp_path, {"documents": docs})
        )
    )
    assert actual == sort_rows(build_expected_row(*row) for row in fingerprints)
    assert max(map(len, groups.values())) > 3


def test_deduplication_keeps_one_row_per_group(frames):
    long_text = prose(1, 3000)
    unique_docs = [
        (1, long_text),
        (4, prose(4)),
        (4, prose(5)),
        (6, None),
        (None, prose(7)),
    ]
    duplicate_docs = [
        (2, long_text),
        (3, f"{long_text} more"),
        (None, long_text),
        (4, prose(4)),
        (7, ""),
        (None, prose(7)),
    ]
    docs_df = with_extra_columns(
        frames.of(unique_docs + duplicate_docs, DOCS_SCHEMA),
        "fingerprint",
        "text_hash",
        "count",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df) == sort_rows(
        (*doc, *["extra"] * 4) for doc in unique_docs
    )


def test_empty_table_and_invalid_config(frames):
    assert near_duplicate_groups(frames.of([], DOCS_SCHEMA)).isEmpty()
    with pytest.raises(ValueError, match="distance"):
        SimHashConfig(max_distance=5)
