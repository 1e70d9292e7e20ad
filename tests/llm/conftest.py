from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import DOCUMENT_SCHEMA


@pytest.fixture
def documents(table) -> Callable[..., DataFrame]:
    """Return a factory that creates a documents DataFrame with three partitions."""
    return lambda *rows: table(DOCUMENT_SCHEMA, *rows).repartition(3)


@pytest.fixture
def in_many_tasks(configure) -> None:
    """Disable AQE partition coalescing and auto-broadcast joins, and use small Arrow batches."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
