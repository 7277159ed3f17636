"""Detect benchmark contamination in training documents using winnowing.

The minimum of every ``w`` consecutive k-gram hashes is kept as a fingerprint, so texts that share ``w + k - 1``
consecutive words always share a fingerprint (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Documents and
benchmark items are joined on fingerprint, and each hit is expanded into candidate passages that are verified
by exact match. Only built-in Spark functions are used.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellflow.llm.corpus import (
    null_safe_left_join,
    document_join_keys,
    null_safe_anti_join,
    sanitize_text,
)
from dwellflow.operators.joins import broadcast_if_small
from dwellflow.sources.scratch import (
    ScratchFolder,
    materialize,
    materialize_with_metrics,
)

# A word is a run of ASCII alphanumerics or non-ASCII characters. Java matches listed characters faster than ranges.
WORD_PATTERN = rf"[{string.ascii_letters}{string.digits}\x{{80}}-\x{{10FFFF}}]+"
# Items shorter than a full passage are fingerprinted by the longest of these prefixes (in words) that fits.
_SHORT_PREFIX_LENGTHS = (3, 1)


@dataclass(frozen=True)
class WinnowingConfig:
    """Winnowing parameters. All shared passages of ``passage_words`` words are found; ``gram_words`` only affects cost."""

    passage_words: int = 10
    gram_words: int = 5

    def __post_init__(self) -> None:
        if min(self.passage_words, self.gram_words) < 1:
            raise ValueError(f"passages and k-grams need a word at least: {self}")

    def gram_size(self, match_length: int) -> int:
        """Return the k-gram size ``k`` used to guarantee detection of matches of ``match_length`` words."""
        return min(self.gram_words, match_length)

    def window_size(self, match_length: int) -> int:
        """Return the window size ``w`` used to guarantee detection of matches of ``match_length`` words."""
        return match_length - self.gram_size(match_length) + 1


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Annotate ``docs`` with their overlap with the items in ``benchmark`` (item_id, text).

    An item's passages are all its runs of ``passage_words`` words, or the whole item if it is shorter. Matching
    ignores ASCII case and word separators. Adds the columns ``n_words``, ``n_hit`` (number of words covered by any
    matched passage), ``hit_spans`` (maximal runs of those words, as zero-based word offsets with an exclusive end),
    ``item_ids`` (ascending) and ``contaminated``.

    Every row is kept and evaluated on its own full text, even if its id is null or duplicated. A null text has no
    words. Duplicate items count once; items with a null id still match but are omitted from ``item_ids``. An empty
    benchmark matches nothing, and empty ``docs`` yield no rows. Other columns pass through, unless overwritten by a
    new column of the same name.
    """
    join_keys = document_join_keys()
    with ScratchFolder(docs.sparkSession, "winnowing") as scratch:
        matches = _find_passage_matches(docs, benchmark, config, scratch).groupBy(
            *join_keys
        )
        matches = matches.agg(
            F.collect_set(F.struct("start", "end")).alias("hit_spans"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        matches = materialize(_with_merged_spans(matches))
    n_hit = F.aggregate(
        "hit_spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return (
        null_safe_left_join(
            docs.withColumn(
                "n_words",
                F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN)).cast("long"),
            ),
            matches,
            join_keys,
        )
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("hit_spans", "item_ids")}
        )
        .withColumns({"n_hit": n_hit, "contaminated": F.size("hit_spans") > 0})
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` that ``mark_contamination`` would flag, leaving the rest unchanged."""
    join_keys = document_join_keys()
    with ScratchFolder(docs.sparkSession, "winnowing") as scratch:
        contaminated_keys = broadcast_if_small(
            _find_passage_matches(docs, benchmark, config, scratch)
            .select(*join_keys)
            .distinct()
        )
    return null_safe_anti_join(docs, contaminated_keys, join_keys)


def winnow(
    df: DataFrame, match_lengths: Sequence[int], config: WinnowingConfig
) -> DataFrame:
    """Explode each row into one row per ``fingerprint`` of its ``words``.

    Each window selects its leftmost minimum hash. A hash selected by several overlapping windows is emitted once,
    with the ``position`` of the first of them.
    """
    hashed = df.withColumns(
        {
            f"grams_{length}": _ngram_hashes(config.gram_size(length))
            for length in match_lengths
        }
    )
    passes = (
        F.struct(
            F.col(f"grams_{length}").alias("grams"),
            _map_sliding_windows(
                F.col(f"grams_{length}"), config.window_size(length), _least
            ).alias("minima"),
        )
        for length in match_lengths
    )
    # Use outer generators so the optimiser does not recompute the arrays to check whether they are empty.
    windows = (
        hashed.select(*df.columns, F.array(*passes).alias("passes"))
        .select(*df.columns, F.inline_outer("passes"))
        .select("*", F.posexplode_outer("minima").alias("position", "fingerprint"))
    )
    fingerprint = F.col("fingerprint")
    prev_pos = F.col("position") - 1
    is_new_minimum = (
        (prev_pos < 0)
        | (fingerprint != F.get("minima", prev_pos))
        | (fingerprint == F.get("grams", prev_pos))
    )
    return windows.filter(is_new_minimum).select(*df.columns, "position", "fingerprint")


def _find_passage_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    config: WinnowingConfig,
    scratch: ScratchFolder,
) -> DataFrame:
    """Return at least one row (doc_id, text_hash, start, end, item_id) per occurrence of a benchmark passage."""
    passages, metrics = materialize_with_metrics(
        _extract_passages(benchmark, config), scratch, reaches=F.collect_set("reach")
    )
    benchmark_fingerprints = broadcast_if_small(
        passages.select("fingerprint", "reach", "length").distinct(), scratch
    )
    item_passages = broadcast_if_small(passages.select("passage", "item_id"), scratch)

    join_keys = document_join_keys()
    tokenized = docs.select(*join_keys.values(), _tokenize_words()).toDF(
        *join_keys, "words"
    )
    # A hash stays selected for at most ``w`` consecutive positions, and a passage may start at any of them.
    context_length = config.window_size(config.passage_words) + config.passage_words - 1
    context = F.slice("words", F.col("position") + 1, context_length).alias("context")
    doc_fingerprints = winnow(
        tokenized, sorted(metrics["reaches"]) or [config.passage_words], config
    )
    hits = doc_fingerprints.select(*join_keys, "position", "fingerprint", context).join(
        benchmark_fingerprints, "fingerprint"
    )

    max_shift = F.greatest(F.col("reach") - config.gram_words, F.lit(0))
    start = F.col("position") + F.col("shift")
    shifted_hits = hits.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), max_shift))
    ).filter(F.col("shift") + F.col("length") <= F.size("context"))
    passage = F.array_join(F.slice("context", F.col("shift") + 1, F.col("length")), " ")
    candidates = shifted_hits.select(
        *join_keys, start, start + F.col("length"), passage
    )
    return (
        candidates.toDF(*join_keys, "start", "end", "passage")
        .join(item_passages, "passage")
        .drop("passage")
    )


def _extract_passages(benchmark: DataFrame, config: WinnowingConfig) -> DataFrame:
    """Return each item's distinct passages, with their ``length`` and the ``fingerprint`` of their first ``reach`` words."""
    full_length = config.passage_words
    words = F.col("words")
    shingles = F.when(F.size(words) < full_length, F.array(words)).otherwise(
        _map_sliding_windows(words, full_length, F.array)
    )
    passages = benchmark.select("item_id", _tokenize_words().alias("words")).withColumn(
        "words", F.explode_outer(shingles)
    )

    def fingerprint_prefix(length: int) -> Column:
        gram_offsets = range(config.gram_size(length))
        hashes = (
            F.xxhash64(*(words[start + k] for k in gram_offsets))
            for start in range(config.window_size(length))
        )
        return F.struct(
            F.lit(length).alias("reach"), _least(*hashes).alias("fingerprint")
        )

    longest_prefix = F.coalesce(
        *(
            F.when(F.size(words) >= n, fingerprint_prefix(n))
            for n in (full_length, *_SHORT_PREFIX_LENGTHS)
        )
    )
    return (
        passages.filter(F.size(words) > 0)
        .distinct()
        .withColumn("longest", longest_prefix)
        .select(
            "item_id",
            F.array_join(words, " ").alias("passage"),
            F.size(words).alias("length"),
            "longest.*",
        )
    )


def _with_merged_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``hit_spans``.

    Starts and ends are sorted independently, so an end that precedes the next start marks a gap.
    """
    starts, ends = F.col("starts"), F.col("ends")
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: (i == F.size(ends) - 1) | (F.get(starts, i + 1) > end)
    )
    return (
        matches.withColumns(
            {
                "starts": F.sort_array("hit_spans.start"),
                "ends": F.sort_array("hit_spans.end"),
            }
        )
        .withColumn(
            "hit_spans",
            F.arrays_zip(merged_starts.alias("start"), merged_ends.alias("end")),
        )
        .drop("starts", "ends")
    )


def _tokenize_words() -> Column:
    lowercased = F.translate(
        sanitize_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def _ngram_hashes(size: int) -> Column:
    return _map_sliding_windows(F.col("words"), size, F.xxhash64)


def _map_sliding_windows(
    values: Column, size: int, combine: Callable[..., Column]
) -> Column:
    """Apply ``combine`` to each sliding window of ``size`` array elements."""
    placeholders = F.array_repeat(F.lit(0), F.size(values) - size + 1)
    return F.transform(
        placeholders,
        lambda _, start: combine(*(F.get(values, start + k) for k in range(size))),
    )


def _least(*values: Column) -> Column:
    return F.least(*values) if len(values) > 1 else values[0]
