"""Tables stored as several files or with new columns, and reports whose text is awkward."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lossfall.plans import streaming, waterfall
from lossfall.session import work_root
from lossfall.sources.files import publish, read_csv, read_dated_snapshots, read_published
from lossfall.sources.tables import Tables


@pytest.fixture(scope="module")
def other_layout(spark, small_tables, tmp_path_factory):
    """The small tables with the unit feed in three files, a new lane slot and a new FC."""
    folder = str(tmp_path_factory.mktemp("layout"))
    for name in ("fulfill_units", "pincodes", "brand_gates"):
        table = spark.read.parquet(os.path.join(small_tables, f"{name}.parquet"))
        if name == "pincodes":
            table = table.withColumn("L1_3", F.lit("fc_new"))
        if name == "brand_gates":
            table = table.withColumn("fc_new", F.lit(0))
        table.repartition(3 if name == "fulfill_units" else 1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("name", ["streaming_unit_dedup", "live_regional_share", "fc_hourly_dispatch"])
def test_streams_read_a_file_a_folder_and_partitions(spark, small_tables, other_layout, tmp_path, name):
    # The same pincodes for all, so that only the feed's layout differs.
    one, parts = tmp_path / "one", tmp_path / "parts"
    for folder in (one, parts):
        shutil.copytree(os.path.join(other_layout, "pincodes.parquet"), folder / "pincodes.parquet")
    shutil.copy(os.path.join(small_tables, "fulfill_units.parquet"), one)
    Tables(spark, small_tables).fulfill_units.withColumn("month", F.month("reserve_ts")).write.partitionBy("month").parquet(
        str(parts / "fulfill_units.parquet"))
    job = getattr(streaming, name)
    single, several, parted = (sorted(map(str, job(spark, str(folder)).collect())) for folder in (one, other_layout, parts))
    assert single and several == parted == single


def test_published_text_is_kept(spark, tmp_path):
    rows = [(1, " padded "), (2, ""), (3, None), (4, 'two\nlines, "quoted" \\ end\\'), (5, "plain")]
    df = spark.createDataFrame(rows, "id int, name string")
    path = str(tmp_path / "report")
    assert sorted(map(tuple, publish(df, path).collect())) == rows
    assert sorted(map(tuple, read_csv(spark, path, df.schema).collect())) == rows


def test_weeks_gather_in_one_folder_and_a_rerun_replaces_its_own(spark, small_tables, tmp_path):
    out = str(tmp_path)
    first = waterfall.waterfall_bu_summary(spark, small_tables, "2025-05-28", out=out)
    waterfall.waterfall_bu_summary(spark, small_tables, "2025-06-04", out=out)
    path = os.path.join(out, "summary")
    again = first.withColumn("residual", F.lit(7.0))
    publish(again, path, ["week_end"])
    found = read_published(spark, path, first.schema, ["week_end"])
    weeks = dict(found.groupBy("week_end").agg(F.max("residual")).collect())
    assert weeks.pop(dt.date(2025, 5, 24)) == 7.0 and list(weeks) == [dt.date(2025, 5, 31)]
    assert sorted(map(str, found.where("residual = 7.0").collect())) == sorted(map(str, again.collect()))


def test_rows_that_do_not_fit_are_set_aside(spark, tmp_path):
    # Files made up for the test: a line break and an empty text within quotes, a missing field and a wrong type.
    (tmp_path / "reco_2025-05-20.csv").write_text('id,name\n1,"two\nlines"\n2,""\n3\n4,\n')
    (tmp_path / "reco_2025-05-27.csv").write_text("id,name\nfive,x\n6,y\n")
    schema = StructType.fromDDL("id int, name string")
    paths, bad = [str(p) for p in tmp_path.glob("*.csv")], str(tmp_path / "bad")
    found = read_dated_snapshots(spark, paths, schema, quarantine=bad)
    first, second = dt.date(2025, 5, 20), dt.date(2025, 5, 27)
    assert sorted(map(tuple, found.collect())) == [(1, "two\nlines", first), (2, "", first), (4, None, first), (6, "y", second)]
    assert sorted(map(tuple, spark.read.parquet(bad).collect())) == [(first, "3"), (second, "five,x")]


def test_jobs_read_tables_of_the_catalogue(spark, small_tables, tmp_path):
    spark.sql(f"CREATE DATABASE store LOCATION '{tmp_path}'")
    for name in ("fulfill_units", "pincodes", "products"):
        spark.catalog.createTable(f"store.{name}", os.path.join(small_tables, f"{name}.parquet"), "parquet")
    for job in (waterfall.top_national_loss_products, waterfall.destination_lanes):
        by_name, by_path = (sorted(map(str, job(spark, place).collect())) for place in ("catalog:store", small_tables))
        assert by_name == by_path and by_name
    spark.sql("CREATE VIEW store.sellers AS SELECT 1 AS seller_id")
    with pytest.raises(TypeError, match="store.sellers.seller_id is int, not string"):
        Tables(spark, "catalog:store").sellers


def test_a_cluster_needs_a_shared_folder():
    class Cluster:
        """Stands for a session on a cluster without a checkpoint folder."""

        class sparkContext:
            master = "spark://host:7077"

        class conf:
            @staticmethod
            def get(key, default):
                return default

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        work_root(Cluster)
