"""Shared helpers for corpus operators. A corpus is a directory with one Parquet table per input."""

from __future__ import annotations

import os
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read ``<corpus_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.

    The file is read on the driver and sent to the executors from there.
    """
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir:
        raise RuntimeError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return Path(tokenizer_dir, name)


def sanitize_text(column: str = "text") -> Column:
    """Cast ``column`` to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def is_held_out(n_folds: int) -> Column:
    """Flag about one in ``n_folds`` documents as held out, by a hash of ``doc_id``. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(0)


def document_join_keys() -> dict[str, Column]:
    """Return the keys for joining results back to documents. The text hash disambiguates duplicate or null ids."""
    return {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64("text")}


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def null_safe_semi_join(
    left: DataFrame, right: DataFrame, keys: Mapping[str, Column]
) -> DataFrame:
    """Return the rows of ``left`` whose ``keys`` match the same-named columns of ``right``. Nulls compare equal."""
    return _null_safe_join(left, right.select(*keys), keys, "left_semi")


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Mapping[str, Column]
) -> DataFrame:
    """Return the rows of ``left`` with no match in ``right``, comparing keys as in ``null_safe_semi_join``."""
    return _null_safe_join(left, right.select(*keys), keys, "left_anti")


def null_safe_left_join(
    left: DataFrame, right: DataFrame, keys: Mapping[str, Column]
) -> DataFrame:
    """Add the non-key columns of ``right`` to ``left``, null if unmatched. Keys match as in ``null_safe_semi_join``."""
    return _null_safe_join(left, right, keys, "left")


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Mapping[str, Column], how: str
) -> DataFrame:
    left_aliases = {name: unique_column_name(left, f"own_{name}") for name in keys}
    right_aliases = {
        name: unique_column_name(left, f"their_{name}") for name in right.columns
    }
    # Compute the join keys up front to avoid shuffling the text just to hash it.
    keyed_left = left.withColumns(
        {left_aliases[name]: key_expr for name, key_expr in keys.items()}
    )
    join_conditions = [
        F.col(left_aliases[name]).eqNullSafe(F.col(right_aliases[name]))
        for name in keys
    ]
    value_columns = {
        name: F.col(alias) for name, alias in right_aliases.items() if name not in keys
    }
    joined = keyed_left.join(right.toDF(*right_aliases.values()), join_conditions, how)
    return joined.withColumns(value_columns).drop(
        *left_aliases.values(), *right_aliases.values()
    )
