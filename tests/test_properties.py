"""Results do not depend on how the landed tables are split into files and partitions."""

import tempfile

import pytest

from chargeline.plans import dashboard, history, pipeline
from oracle import rows_of


@pytest.fixture(scope="module")
def resplit(spark, data_root):
    """The sf0.01 tables rewritten by Spark as folders of several files in another order."""
    src = f"{data_root}/sf0.01"
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.read.parquet(f"{src}/export_snapshots.parquet").repartition(3).write.parquet(f"{out}/export_snapshots.parquet")
    (spark.read.parquet(f"{src}/export_documents.parquet").repartition(7)
          .write.parquet(f"{out}/export_documents.parquet"))
    return out


@pytest.mark.parametrize("job", [pipeline.quality_report, dashboard.top_makes_in_top_cities,
                                 dashboard.recommended_models, history.latest_vehicle_state,
                                 history.snapshot_diff], ids=lambda f: f.__name__)
def test_same_result_whatever_the_file_split(spark, data_root, resplit, job):
    assert rows_of(job(spark, resplit).collect()) == rows_of(job(spark, f"{data_root}/sf0.01").collect())
