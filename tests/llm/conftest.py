import pytest

from vinledger.llm.tokenizing import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture
def small_batches(configure) -> None:
    """Use small Arrow batches and disable AQE shuffle partition coalescing."""
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
