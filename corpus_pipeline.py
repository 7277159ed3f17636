"""From a raw corpus to training batches: filter, deduplicate, decontaminate, redact and pack.

Each stage takes (spark, docs, corpus_dir) and processes the full output of the previous stage. All stages except
the last preserve their input columns. Run it with ``spark-submit corpus_pipeline.py CORPUS OUTPUT``.

Calling a stage directly may leave the session's Arrow batch size reduced; ``run`` restores that setting.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from dwellflow.llm import decontamination, packing, pii, quality, simhash
from dwellflow.llm.batches import enable_small_arrow_batches, small_arrow_batches
from dwellflow.llm.corpus import read_table, resolve_tokenizer_path
from dwellflow.llm.queries import TOKENIZER, quality_model
from dwellflow.llm.token_counts import count_tokens
from dwellflow.session import build_session
from dwellflow.sources.outputs import JobOutputs
from dwellflow.sources.scratch import ScratchFolder, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier trained on the corpus labels.

    Null text is treated as an empty string. If the corpus has no labels, all documents are kept.
    """
    enable_small_arrow_batches(spark)
    return quality.drop_low_quality(docs, quality_model(spark, corpus_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of near-duplicates.

    Exact duplicate rows count as a cluster, and all null and blank texts form a single cluster.
    """
    return simhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the corpus benchmark. Null and empty texts never match."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, corpus_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars`` for the modified texts.

    No documents are dropped. Those with no PII or with null text are returned unchanged.
    """
    enable_small_arrow_batches(spark)
    return pii.redact_pii(docs, pii.train_tagger(docs), length_column="n_chars")


def pack(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Pack the tokens of all documents into batches. A null or empty text yields one empty sequence."""
    return packing.plan_batches(count_tokens(docs, resolve_tokenizer_path(TOKENIZER)))


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, corpus_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``corpus_dir`` and return the batches.

    Each stage's result is written as Parquet under its name in ``output`` and read back by the next stage.
    The batches reference the texts in the ``pii`` table. Without ``output``, only the batches are kept.
    """
    if output is None:
        with ScratchFolder(spark, "corpus") as scratch:
            return materialize(run(spark, corpus_dir, scratch.uri))
    outputs = JobOutputs(spark, output)
    docs = read_table(spark, corpus_dir, "documents")
    with small_arrow_batches(spark):
        for name, stage in STAGES:
            docs = outputs.write_table(name, stage(spark, docs, corpus_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and print the output row count of each stage."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="folder for one Parquet table per stage")
    args = parser.parse_args()
    spark = build_session("dwellflow-corpus")
    run(spark, args.corpus, args.output)
    for name, _ in STAGES:
        print(
            name, spark.read.parquet(JobOutputs(spark, args.output).path(name)).count()
        )


if __name__ == "__main__":
    main()
