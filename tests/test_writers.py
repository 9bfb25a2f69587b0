"""How tables are written: without sorting rows by folder, in files of bounded size, and each line moved once."""

import datetime as dt
import glob

from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from tillroll.operators import profile
from tillroll.plans import loading
from tillroll.sources import publish, sinks
from tillroll.streaming import jobs

KEY = "spark.sql.maxConcurrentOutputFileWriters"


def _folders_open_in_writes(spark, monkeypatch):
    seen, save = [], DataFrameWriter.save

    def spied(self, path):
        seen.append(int(spark.conf.get(KEY)))
        return save(self, path)
    monkeypatch.setattr(DataFrameWriter, "save", spied)
    return seen


def test_exports_are_written_without_a_sort(spark, odd_root, tmp_path, monkeypatch):
    seen = _folders_open_in_writes(spark, monkeypatch)
    loading.ingest_exports(spark, odd_root, out=str(tmp_path / "exports"))
    assert seen == [sinks.OPEN_FOLDERS]


def test_streams_write_without_a_sort(spark, odd_root, tmp_path, monkeypatch):
    seen, run = [], jobs._run

    def spied(query):
        seen.append(int(spark.conf.get(KEY)))
        run(query)
    monkeypatch.setattr(jobs, "_run", spied)
    jobs.stream_clean_split(spark, odd_root, out=str(tmp_path / "split"))
    jobs.stream_ingest_exports(spark, odd_root, out=str(tmp_path / "exports"))
    assert seen == [sinks.OPEN_FOLDERS] * 2


def _published_plans(monkeypatch):
    plans, write = [], publish.write_version

    def spied(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return write(df, *args, **kwargs)
    monkeypatch.setattr(publish, "write_version", spied)
    return plans


def test_duplicates_are_told_apart_by_digest(spark):
    at = dt.datetime(2024, 1, 1, 0, 0, 0, 1)
    rows = [("a", None, at), (None, "a", at), ("", None, at), (None, None, at), (None, None, at.replace(microsecond=2)),
            ("a", None, at), (None, None, at)]
    found = profile.profile_duplicates(spark.createDataFrame(rows, "x string, y string, t timestamp_ntz"))
    assert tuple(found.first()) == (7, 5, 2, 2, 2)
    assert "hashpartitioning(_row#" in found._jdf.queryExecution().executedPlan().toString()


def test_sql_over_fresh_tables_moves_each_line_once(spark, odd_root, monkeypatch):
    plans = _published_plans(monkeypatch)
    loading.run_sql(spark, odd_root)
    assert 0 <= plans[0].index("Generate explode") < plans[0].index("RepartitionByExpression")


def test_duplicates_are_counted_after_the_move(spark):
    rows = spark.range(30_000).select((F.col("id") % 20_000).alias("id"), F.lit(None).cast("string").alias("text"))
    found = profile.profile_duplicates(rows)
    assert tuple(found.first()) == (30_000, 20_000, 10_000, 10_000, 2)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" not in plan.split("hashpartitioning(_row#", 1)[1]
