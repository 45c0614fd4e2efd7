from unittest.mock import Mock

import pytest

from changemill.sources.files import HadoopFolder
from changemill.sources.scratch import IterationMaterializer, new_scratch_path
from tests.comparison import assert_same_rows


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "work")
    second_path = new_scratch_path(spark, "work")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_path != second_path
    assert first_path.startswith(checkpoint_dir)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_raises_on_cluster_without_checkpoint_dir(master):
    mock_spark = Mock()
    mock_spark.sparkContext.master = master
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark, "work")


def test_materializer_retains_only_latest_iteration(spark):
    materializer = IterationMaterializer(spark, "doubling")
    df = spark.range(1, 3, numPartitions=1)
    for _ in range(3):
        df = materializer.advance(df.selectExpr("2 * id AS id"))
    assert_same_rows(df, [(8,), (16,)])
    (file,) = df.inputFiles()
    assert len(HadoopFolder(spark, file.rsplit("/", 2)[0]).entries()) == 1
