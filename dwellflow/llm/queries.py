"""Corpus queries that run the operators with production settings. Each is called as ``function(spark, corpus)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellflow.llm import (
    decontamination,
    language_model,
    neighbours,
    packing,
    pii,
    quality,
    simhash,
)
from dwellflow.llm.corpus import (
    null_safe_left_join,
    document_join_keys,
    is_held_out,
    read_table,
    resolve_tokenizer_path,
)
from dwellflow.llm.pii_patterns import PII_TYPES
from dwellflow.llm.subwords import SubwordVocabulary
from dwellflow.llm.token_counts import count_tokens
from dwellflow.llm.unigram import compute_unigram_scores

TOKENIZER = "byte_bpe_50k.json"
SUBWORD_RANKS = "byte_bpe_multi_50k.tiktoken"
TOKEN_LIMIT = 512
# One in N rows is, respectively, a search query, held out from the language model, or held out from the classifier.
QUERY_SPACING = 20
LANGUAGE_MODEL_FOLDS = 10
QUALITY_FOLDS = 5


def near_duplicate_components(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and its near-duplicate group."""
    groups_df = simhash.near_duplicate_groups(read_table(spark, corpus, "documents"))
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def benchmark_overlap(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's count of words that overlap benchmark passages, and a digest of the matched item IDs."""
    docs = read_table(spark, corpus, "documents")
    benchmark = read_table(spark, corpus, "benchmark")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return decontamination.mark_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def nearest_embeddings(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding, searching all embeddings."""
    embeddings = read_table(spark, corpus, "embeddings")
    return neighbours.search(
        neighbours.build_index(embeddings),
        embeddings.filter(F.col("vec_id") % QUERY_SPACING == 0),
    )


def language_model_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's log10 probability under the unigram and attention models, with a 10% holdout."""
    docs = read_table(spark, corpus, "documents")
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    join_keys = {name: F.col(name) for name in document_join_keys()}
    scores_df = language_model.score_documents(
        docs, ~held_out, SubwordVocabulary(resolve_tokenizer_path(SUBWORD_RANKS))
    )
    joined_df = null_safe_left_join(
        compute_unigram_scores(docs, docs.filter(~held_out)),
        scores_df.dropDuplicates(list(join_keys)),
        join_keys,
    )
    count_cols = ("n_tokens", "n_known", "train_tokens")
    return joined_df.select(
        "doc_id", held_out.alias("held_out"), *count_cols, "base_score", "score"
    )


def document_token_counts(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``TOKEN_LIMIT`` tokens."""
    counts_df = count_tokens(
        read_table(spark, corpus, "documents"), resolve_tokenizer_path(TOKENIZER)
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def quality_model(spark: SparkSession, corpus: str) -> quality.QualityModel:
    """Train the classifier on the corpus's ``quality`` labels, with a 20% holdout."""
    labels = read_table(spark, corpus, "labels").withColumn("label", F.col("quality"))
    return quality.train_classifier(
        read_table(spark, corpus, "documents"),
        labels.filter(~is_held_out(QUALITY_FOLDS)),
    )


def quality_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's probability of being high quality, and its predicted label."""
    scored_df = quality.score_quality(
        read_table(spark, corpus, "documents"), quality_model(spark, corpus)
    )
    return scored_df.select(
        "doc_id", is_held_out(QUALITY_FOLDS).alias("held_out"), "score", "predicted"
    )


def length_bucket_batches(spark: SparkSession, corpus: str) -> DataFrame:
    """Assign every sequence of every document to a training batch and a position within it."""
    return packing.plan_batches(document_token_counts(spark, corpus))


def personal_data_spans(spark: SparkSession, corpus: str) -> DataFrame:
    """Return per-type counts and a digest of each document's rule-based PII spans, plus a list of all its spans."""
    docs = read_table(spark, corpus, "documents")
    rule_spans = F.filter("spans", lambda span: span["is_certain"])

    def count_spans(pii_type: str) -> Column:
        return (
            F.size(F.filter(rule_spans, lambda span: span["kind"] == pii_type))
            .cast("long")
            .alias(f"n_{pii_type}")
        )

    return pii.detect_pii(docs, pii.train_tagger(docs)).select(
        "doc_id",
        *map(count_spans, PII_TYPES),
        F.sha2(pii.format_spans(rule_spans), 256).alias("base_sha256"),
        pii.format_spans(F.col("spans")).alias("spans"),
    )
