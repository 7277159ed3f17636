from __future__ import annotations

from collections.abc import Iterator

import pytest

from dwellflow.session import session_settings


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark) -> Iterator[None]:
    """Use enough partitions to exercise cross-partition logic while keeping task overhead low on small inputs."""
    with session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.leafNodeDefaultParallelism": "3",
        },
    ):
        yield
