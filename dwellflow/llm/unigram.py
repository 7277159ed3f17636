"""A unigram model of a corpus, used as a baseline for the language model's scores."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellflow.functions.columns import total
from dwellflow.llm.batches import small_arrow_batches
from dwellflow.llm.corpus import document_join_keys
from dwellflow.llm.subwords import split_words
from dwellflow.llm.terms import COMMON_TERM_BYTES, count_terms, sum_term_values
from dwellflow.sources.scratch import (
    ScratchFolder,
    materialize,
    materialize_with_metrics,
)


def compute_unigram_scores(
    docs: DataFrame,
    train_docs: DataFrame,
    smoothing: float = 0.1,
    common_bytes: int = COMMON_TERM_BYTES,
) -> DataFrame:
    """Return (doc_id, text_hash, n_tokens, n_known, train_tokens, base_score) for every row of ``docs``.

    Tokens come from ``split_words``, so a null or empty text has only the end-of-text token. ``base_score`` is
    the sum of log10((c + smoothing) / (N + smoothing * (V + 1))) over the tokens, where N is the token count of
    ``train_docs``, V its vocabulary size and c the token's frequency in it. Duplicate rows are each counted.
    With no training texts, every token is out of vocabulary and every score is 0. ``common_bytes`` limits the
    size of the broadcast term table and does not affect the result.
    """
    join_keys = document_join_keys()
    texts = docs.select(*join_keys.values(), "text").toDF(*join_keys, "text")
    # A token's value is its log probability minus that of an out-of-vocabulary (OOV) token.
    counts = count_terms(train_docs, split_words).withColumn(
        "value", F.log10(1 + F.col("count") / smoothing)
    )
    with ScratchFolder(docs.sparkSession, "unigram") as scratch, small_arrow_batches(
        docs.sparkSession
    ):
        counts, metrics = materialize_with_metrics(
            counts, scratch, tokens=total("count"), distinct=F.count("*")
        )
        oov_log_prob = math.log10(
            smoothing / (metrics["tokens"] + smoothing * (metrics["distinct"] + 1))
        )
        scores = sum_term_values(
            texts, split_words, counts, scratch, common_bytes
        ).select(
            *join_keys,
            F.col("n_terms").alias("n_tokens"),
            F.col("n_found").alias("n_known"),
            F.lit(metrics["tokens"]).cast("long").alias("train_tokens"),
            (F.col("total") + F.col("n_terms") * oov_log_prob).alias("base_score"),
        )
        return materialize(scores)
