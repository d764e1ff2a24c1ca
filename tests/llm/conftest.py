import pytest


@pytest.fixture
def many_seams(configure):
    """Split small inputs into multiple partitions and tiny Arrow batches to simulate large inputs."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
        }
    )
