"""Streaming jobs: same rows as the batch jobs, across stops and restarts."""

import datetime as dt
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tillroll.plans import loading
from tillroll.streaming import jobs
from sqlcheck import assert_matches_sql

MONTHLY_KPIS_SQL = jobs.STREAM_MONTHLY_KPIS_SQL


def _arrivals(source_root, table, target, parts):
    """Split a table into ``parts`` files in arrival (stored) order under target/<table>.parquet/."""
    data = pq.read_table(os.path.join(source_root, f"{table}.parquet"))
    folder = os.path.join(target, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-data.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        files.append((path, data.slice(i * step, step)))
    return files


def _land(files):
    for path, chunk in files:
        pq.write_table(chunk, path)


@pytest.mark.parametrize("job,sql_for", [
    (jobs.stream_monthly_kpis, lambda: MONTHLY_KPIS_SQL),
    (jobs.stream_rfm_refresh, lambda: jobs.STREAM_RFM_REFRESH_SQL),
])
def test_stream_survives_restarts(spark, odd_root, tmp_path, job, sql_for):
    landing = str(tmp_path / "landing")
    files = _arrivals(odd_root, "invoice_lines", landing, 3)
    out = str(tmp_path / "out")
    _land(files[:1])
    job(spark, landing, out=out, max_files_per_trigger=1)
    _land(files[1:])
    job(spark, landing, out=out, max_files_per_trigger=1)
    final = job(spark, landing, out=out, max_files_per_trigger=1)
    assert_matches_sql(final, sql_for(), odd_root)


def test_monthly_kpis_equal_batch_kpis(spark, small_root, tmp_path):
    landing = str(tmp_path / "landing")
    _land(_arrivals(small_root, "invoice_lines", landing, 2))
    got = jobs.stream_monthly_kpis(spark, landing, out=str(tmp_path / "out"), max_files_per_trigger=1)
    assert_matches_sql(got, MONTHLY_KPIS_SQL, small_root)


def test_stream_ingest_exports_restart(spark, odd_root, tmp_path):
    landing = str(tmp_path / "landing")
    files = _arrivals(odd_root, "export_rows", landing, 4)
    out = str(tmp_path / "out")
    _land(files[:2])
    jobs.stream_ingest_exports(spark, landing, out=out, max_files_per_trigger=1)
    _land(files[2:])
    final = jobs.stream_ingest_exports(spark, landing, out=out, max_files_per_trigger=1)
    assert_matches_sql(final, loading.INGEST_EXPORTS_SQL, odd_root)


def test_rfm_refresh_touches_only_customers_with_new_lines(spark, tmp_path):
    folder = tmp_path / "in" / "invoice_lines.parquet"
    columns = "invoice string, stock_code string, description string, quantity int, invoice_ts timestamp_ntz, price decimal(18,3), customer_id bigint, country string, loaded_at timestamp_ntz"

    def arrive(*rows):
        lines = spark.createDataFrame([(i, "1", None, 1, dt.datetime(2024, 11, day), Decimal(5000), who, None, None) for i, day, who in rows], columns)
        lines.coalesce(1).write.mode("append").parquet(str(folder))
        found = jobs.stream_rfm_refresh(spark, str(tmp_path / "in"), out=str(tmp_path / "out")).collect()
        return {r.customer_id: (r.recency, r.frequency, r.monetary, r.segment) for r in found}

    first = arrive(("1", 1, 7), ("2", 2, 8))
    assert first == {7: (39, 1, 5000, "promising_high_value"), 8: (38, 1, 5000, "promising_high_value")}
    # The second line of an invoice comes later and is no second order.
    assert arrive(("1", 1, 7)) == first | {7: (39, 1, 10000, "promising_high_value")}
    written = spark.read.parquet(str(tmp_path / "out" / "segments"))
    assert sorted((r.batch_id, r.customer_id) for r in written.collect() if r.batch_id) == [(1, 7)]
