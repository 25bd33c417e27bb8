import pytest
from pyspark.sql import DataFrameWriter

from storescan.sources.scratch import materialize

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@pytest.fixture(autouse=True)
def forget_the_choice(spark):
    yield
    spark.conf.unset(SHUFFLE_CLEANUP_KEY)


@pytest.mark.parametrize(("chosen", "expected"), [(None, "true"), ("false", "false")])
def test_shuffle_cleanup_is_enabled_unless_overridden(
    spark, monkeypatch, chosen, expected
):
    original_write = DataFrameWriter.parquet
    observed = []
    if chosen:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, chosen)

    def record_conf_and_write(writer, *args, **kwargs):
        observed.append(spark.conf.get(SHUFFLE_CLEANUP_KEY))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_conf_and_write)
    assert materialize(spark.range(3)).count() == 3
    assert (observed, spark.conf.get(SHUFFLE_CLEANUP_KEY, None)) == ([expected], chosen)
