"""The resumable backfill and the streaming jobs, checked against batch results."""

from __future__ import annotations

import datetime as dt
import os
import threading

from pyspark.sql import functions as F

from lossfall.functions.dates import report_week
from lossfall.plans import reference_sql, reports, streaming as stream_jobs
from lossfall.plans import waterfall as jobs
from lossfall.sources.tables import Tables
from lossfall.streaming import units as streams

from compare import differences, duckdb_rows, duckdb_with_tables, spark_rows


def test_backfill_resumes_without_redoing_weeks(spark, small_tables, tmp_path):
    out = str(tmp_path / "backfill")
    first_end = dt.date(2025, 5, 24)
    jobs.waterfall_backfill(spark, small_tables, out, first_end, dt.date(2025, 5, 31))
    ledger = spark.read.parquet(os.path.join(out, "_ledger"))
    assert ledger.count() == 2
    back = jobs.waterfall_backfill(spark, small_tables, out, first_end, dt.date(2025, 6, 7))
    assert spark.read.parquet(os.path.join(out, "_ledger")).count() == 3
    week = back.where(F.col("week_end") == dt.date(2025, 5, 31)).drop("week_end")
    direct = jobs._detail(spark, small_tables, report_week(dt.date(2025, 6, 4))).drop("week_end")
    assert not differences(spark_rows(week), spark_rows(direct))


def _split_feed(spark, small_tables):
    """The feed cut at its median ingest time, to stand for two deliveries."""
    feed = Tables(spark, small_tables).fulfill_units
    micros = F.unix_micros(F.col("ingest_ts").cast("timestamp"))
    middle = feed.agg(F.percentile_approx(micros, 0.5)).first()[0]
    return feed.where(micros <= middle), feed.where(micros > middle)


def test_streams_resume_and_match_batch(spark, small_tables, tmp_path):
    con = duckdb_with_tables(small_tables)
    early, late = _split_feed(spark, small_tables)
    landing = tmp_path / "landing"
    landing.mkdir()
    os.symlink(os.path.join(small_tables, "pincodes.parquet"), landing / "pincodes.parquet")
    feed = str(landing / "fulfill_units.parquet")
    names = ("streaming_unit_dedup", "live_regional_share", "fc_hourly_dispatch")
    for part in (early, late):
        part.coalesce(1).sortWithinPartitions("ingest_ts").write.mode("append").parquet(feed)
        found = {name: getattr(stream_jobs, name)(spark, str(landing), out=str(tmp_path / name)) for name in names}
    for name, result in found.items():
        _, expected = duckdb_rows(con, reference_sql(name))
        diff = differences(spark_rows(result), expected)
        assert not diff, (name, diff)


def test_a_batch_that_runs_again_adds_nothing(spark, small_tables, tmp_path):
    """A stop after a batch was written and before it was recorded: the same rows come once more."""
    early, _ = _split_feed(spark, small_tables)
    table = str(tmp_path / "units")
    for _ in range(2):
        streams.add_new_units(streams.earliest_reports(early), table)
    assert spark.read.parquet(table).count() == early.select("unit_id").distinct().count()


def test_stream_job_wrapper(spark, small_tables):
    result = stream_jobs.fc_hourly_dispatch(spark, small_tables)
    assert result.columns == ["fc", "window_start", "window_end", "units"]
    assert result.count() > 0


def test_approx_distinct_units_error_bounds(spark, small_tables):
    est = reports.approx_distinct_units(spark, small_tables)
    con = duckdb_with_tables(small_tables)
    exact = dict(((r[0], r[1], r[2]), r[3]) for r in con.execute("""
        select fc, p.zone, cast(reserve_ts as date) - cast(dayofweek(cast(reserve_ts as date)) as integer),
               count(distinct unit_id)
        from fulfill_units f
        left join (select pincode, any_value(zone) zone from pincodes group by pincode) p
          on p.pincode = f.dest_pincode
        where status not in ('customer_cancelled', 'seller_cancelled',
                             'warehouse_cancellation_requested', 'procurement_cancellation_requested')
        group by 1, 2, 3""").fetchall())
    rows = est.collect()
    assert len(rows) == len(exact)
    errors = [abs(r["units_estimate"] - exact[(r["fc"], r["dest_zone"], r["week_start"])])
              / exact[(r["fc"], r["dest_zone"], r["week_start"])] for r in rows]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_sla_quantiles_rank_bounds(spark, small_tables):
    est = {(r["bu"], r["city_tier"]): r for r in reports.approx_sla_quantiles(spark, small_tables).collect()}
    con = duckdb_with_tables(small_tables)
    groups = {}
    for bu, tier, sla in con.execute("""
        select p.bu, g.city_tier, o.sla from order_units o
        left join products p on p.product_key = o.product_key
        left join (select pincode, any_value(city_tier) city_tier from pincodes group by pincode) g
          on g.pincode = o.dest_pincode
        where o.sla is not null""").fetchall():
        groups.setdefault((bu, tier), []).append(sla)
    assert set(groups) == set(est)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        row = est[key]
        assert row["n"] == n
        for q, got in ((0.5, row["p50"]), (0.9, row["p90"])):
            lo = sum(v < got for v in values)
            hi = sum(v <= got for v in values)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (key, q)


def test_weeks_run_side_by_side_on_shared_tables(spark, small_tables, tmp_path, monkeypatch):
    """Each week waits for the other before it begins, and both get the same standing tables."""
    both, detail, standing = threading.Barrier(2, timeout=60), jobs._detail, []

    def detail_of_both(*args, **options):
        standing.append(options["standing"])
        both.wait()
        return detail(*args, **options)

    monkeypatch.setattr(jobs, "_detail", detail_of_both)
    weeks = jobs.waterfall_backfill(spark, small_tables, str(tmp_path / "run"), dt.date(2025, 5, 24), dt.date(2025, 5, 31))
    assert weeks.select("week_end").distinct().count() == 2
    assert len(standing) == 2 and standing[0] is standing[1]
