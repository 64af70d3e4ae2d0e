import pytest


@pytest.fixture
def without_python_workers(spark, monkeypatch) -> None:
    """Fail the test if any Python code is serialized to run on the executors."""

    def fail_on_serialize(*args, **kwargs):
        raise AssertionError("Python code was sent to the executors")

    monkeypatch.setattr(
        "pyspark.serializers.CloudPickleSerializer.dumps", fail_on_serialize
    )
