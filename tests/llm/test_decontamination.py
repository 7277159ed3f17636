from __future__ import annotations

import random

import pytest

from dwellflow.llm import queries, queries_sql
from dwellflow.llm.decontamination import (
    WinnowingConfig,
    drop_contaminated,
    mark_contamination,
    winnow,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    run_corpus_sql,
    prose,
    has_python_udf,
    with_extra_columns,
    write_corpus,
)
from tests.support import sort_rows, rows

ITEMS_SCHEMA = "item_id long, text string"
TWELVE_WORD_TEXT = "a b c d e f g h i j k l"


def test_hits_spans_and_item_ids_match_hand_computed_values(frames):
    items = [
        (10, TWELVE_WORD_TEXT),
        (9, "K-L m"),
        (9, "k l m"),
        (None, "zéro"),
        (3, None),
        (4, "?!"),
    ]
    expected = [
        (1, "x A,B c.d e f g h i J y", 12, 10, [(1, 11)], [10]),
        (2, "a b c d e f g h i x j k l", 13, 0, [], []),
        (3, f"{TWELVE_WORD_TEXT} m x k l m", 17, 16, [(0, 13), (14, 17)], [9, 10]),
        (3, "k l m k l m", 6, 6, [(0, 6)], [9]),
        (4, "Zéro ZÉRO zéros", 3, 1, [(0, 1)], []),
        (None, "k l m", 3, 3, [(0, 3)], [9]),
        (None, "k l m", 3, 3, [(0, 3)], [9]),
        (None, "k l", 2, 0, [], []),
        (5, None, 0, 0, [], []),
        (6, "", 0, 0, [], []),
    ]
    docs = with_extra_columns(
        frames.of(expected, DOCS_SCHEMA), "words", "item_id", "n_hit", "text_hash"
    )
    benchmark = with_extra_columns(frames.of(items, ITEMS_SCHEMA), "doc_id", "words")
    marked_df = mark_contamination(docs, benchmark)
    assert rows(
        marked_df.select("doc_id", "text", "n_words", "n_hit", "hit_spans", "item_ids")
    ) == sort_rows(expected)
    assert not has_python_udf(marked_df)
    expected_clean = [(*row[:2], *["extra"] * 5) for row in expected if not row[3]]
    assert rows(drop_contaminated(docs, benchmark)) == sort_rows(expected_clean)


@pytest.mark.parametrize(
    "winnowing",
    [
        WinnowingConfig(),
        WinnowingConfig(10, 2),
        WinnowingConfig(6, 1),
        WinnowingConfig(2, 5),
    ],
)
def test_finds_all_shared_passages_in_repetitive_text(frames, winnowing):
    """A vocabulary of mostly two words makes hash ties within a window common."""
    rng = random.Random(1)
    items = [
        rng.choices("ab", [4, 1], k=length) for length in (7, 9, 10, 11, 14, 25)
    ] + [["a"] * 12, ["c"], ["b", "c"]]
    docs = [rng.choices("abc", [40, 10, 1], k=rng.randint(0, 70)) for _ in range(150)]
    passage_words = winnowing.passage_words

    def brute_force_hits(words: list[str]) -> tuple[int, list[int]]:
        hits = [
            (item_id, start + offset)
            for item_id, item in enumerate(items)
            for passage in (
                item[i : i + passage_words]
                for i in range(max(len(item) - passage_words + 1, 1))
            )
            for start in range(len(words))
            if words[start : start + len(passage)] == passage
            for offset in range(len(passage))
        ]
        return len({position for _, position in hits}), sorted(
            {item_id for item_id, _ in hits}
        )

    input_dfs = (
        frames.of(enumerate(map(" ".join, texts)), schema)
        for texts, schema in ((docs, DOCS_SCHEMA), (items, ITEMS_SCHEMA))
    )
    marked_df = mark_contamination(*input_dfs, winnowing).select(
        "doc_id", "n_hit", "item_ids"
    )
    assert rows(marked_df) == [
        (doc_id, *brute_force_hits(words)) for doc_id, words in enumerate(docs)
    ]


def test_winnowing_density_is_two_over_window_size_plus_one(frames):
    fingerprints = winnow(
        frames.of([(prose(1, 20_000).split(),)], "words array<string>"),
        [10],
        WinnowingConfig(),
    )
    assert fingerprints.count() == pytest.approx(20_000 * 2 / 7, rel=0.05)


def test_finds_overlap_at_end_of_very_long_text(spark, tmp_path):
    long_text = dict(EDGE_CASE_DOCS)[904]
    corpus_dir = write_corpus(
        tmp_path,
        {
            "documents": EDGE_CASE_DOCS,
            "benchmark": [(1, " ".join(long_text.split()[-5000:]))],
        },
    )
    result = rows(queries.benchmark_overlap(spark, corpus_dir))
    assert len(result) == len(EDGE_CASE_DOCS)
    assert [row[:4] for row in result if row[-1]] == [(904, 120_000, 5000, 1)]


def test_empty_tables(frames):
    docs = frames.of([(1, TWELVE_WORD_TEXT)], DOCS_SCHEMA)
    benchmark = frames.of([(1, TWELVE_WORD_TEXT)], ITEMS_SCHEMA)
    assert rows(
        mark_contamination(docs, benchmark.limit(0)).select("n_words", "contaminated")
    ) == [(12, False)]
    assert mark_contamination(docs.limit(0), benchmark).isEmpty()


def test_query_matches_reference_sql(spark, small_archive):
    actual = rows(queries.benchmark_overlap(spark, small_archive))
    assert actual == run_corpus_sql(small_archive, queries_sql.BENCHMARK_OVERLAP_SQL)
    assert any(row[-1] for row in actual)
