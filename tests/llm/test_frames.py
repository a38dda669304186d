"""Test the intermediate tables that corpus operators stage between steps."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from spotgrid.llm.frames import broadcast_if_small, scratch_tables, staged
from tests.comparison import get_physical_plan


def test_restores_spark_conf_when_staging_fails(spark):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(conf_key)
    with pytest.raises(PySparkException):
        staged(spark.range(1).select(F.raise_error("stop").cast("long")))
    assert spark.conf.get(conf_key) == original_value


def test_deletes_scratch_tables_and_keeps_derived_tables(spark):
    with scratch_tables(spark) as stage:
        scratch_df = stage(spark.range(3))
        files = [Path(urlparse(file).path) for file in scratch_df.inputFiles()]
        result_df = staged(scratch_df)
        assert all(map(Path.exists, files))
    assert not any(map(Path.exists, files)) and result_df.count() == 3


@pytest.mark.parametrize(
    ("row_bytes", "join"), [(10, "BroadcastHashJoin"), (10**9, "SortMerge")]
)
def test_broadcast_depends_on_size_in_bytes(spark, row_bytes, join):
    right_df = broadcast_if_small(spark.range(3), F.lit(row_bytes))
    assert join in get_physical_plan(spark.range(9).join(right_df, "id"))
