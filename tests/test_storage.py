import pytest
from pyspark.errors import PySparkException

from weirline.storage import Folder, RollingMaterializer, materialize


def files_exist(spark, files):
    return [Folder(spark, file).exists() for file in files]


def test_rolling_materializer_deletes_only_its_own_previous_result(spark):
    materializer = RollingMaterializer()
    input_df = materialize(spark.range(3, numPartitions=1), "given")
    first_df = materializer.store(input_df.selectExpr("id + 1 AS id"), "step")
    files = [*input_df.inputFiles(), *first_df.inputFiles()]
    second_df = materializer.store(first_df.selectExpr("id * 10 AS id"), "step")
    assert files_exist(spark, files) == [True, False]
    assert sorted(row.id for row in second_df.collect()) == [10, 20, 30]


def test_failed_materialization_leaves_previous_result_readable(spark):
    materializer = RollingMaterializer()
    first_df = materializer.store(spark.range(3), "step")
    with pytest.raises(PySparkException):
        materializer.store(
            first_df.selectExpr("IF(id = 2, raise_error('broken'), id) AS id"), "step"
        )
    assert first_df.count() == 3
