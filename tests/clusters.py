"""Runs jobs as on a cluster whose warehouse is Spark's default folder, which all machines share."""

from pyspark.sql import DataFrame

from oracle import assert_same, rows_of


def assert_runs_on_cluster(spark, monkeypatch, folder, job, tables_dir: str, sql: str | None = None) -> None:
    """The rows must be those of ``sql``, or without it those of the same job on one machine."""
    expected = None if sql else rows_of(job(spark, tables_dir).collect())
    conf = type(spark.conf)
    get, warehouse = conf.get, {"spark.sql.warehouse.dir": f"file:{folder}/spark-warehouse"}
    monkeypatch.chdir(folder)
    monkeypatch.setattr(conf, "get", lambda self, key, *default: warehouse.get(key) or get(self, key, *default))
    monkeypatch.setattr(spark.sparkContext, "master", "spark://host:7077")
    got: DataFrame = job(spark, tables_dir)
    if sql:
        assert_same(got, sql, tables_dir)
    else:
        assert expected and rows_of(got.collect()) == expected
    assert (folder / "spark-warehouse" / "chargeline").is_dir()
