"""Physical-plan properties that matter at scale: no Python evaluation in the
analytic jobs, date filters pushed into the scan, pruned columns, partial
aggregation before the shuffle and a per-group limit before the shuffle for
top-k reports. Also: results do not depend on the number of partitions."""

from __future__ import annotations

import pytest

from stridelake import jobs
from stridelake.operators import spikes

ANALYTIC = ["daily_stress", "time_in_zones", "weekly_zone_volume", "activity_detail", "period_kpis_all_presets",
            "personal_time_in_zones", "activity_hr_percentiles", "validate_activity_files", "parse_sleep_files",
            "fitness_fatigue", "load_recovery_correlation"]


def plan_of(df) -> str:
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


@pytest.mark.parametrize("name", ANALYTIC)
def test_no_python_in_analytic_plans(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_date_range_reaches_the_scan(spark, sf001):
    plan = plan_of(jobs.activity_stress(spark, sf001, "2025-03-01", "2025-03-31"))
    assert "GreaterThanOrEqual(start_time_gmt,2025-03-01T00:00)" in plan
    assert "GreaterThanOrEqual(activity_id,20250301000000)" in plan
    assert "LessThanOrEqual(activity_id,20250331235959)" in plan


def test_sample_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(jobs.time_in_zones(spark, sf001))
    sample_scans = [line for line in plan.splitlines() if "sample_store.parquet" in line]
    assert sample_scans and all("ReadSchema: struct<athlete_id:bigint,activity_id:bigint,heart_rate:int>" in line
                                for line in sample_scans)


def test_partial_aggregation_before_shuffle(spark, sf001):
    plan = plan_of(jobs.daily_stress(spark, sf001))
    assert "partial_sum" in plan


def test_medians_are_sorted_only_for_samples_that_may_be_spikes(spark, sf001):
    tables = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("activity_store", "sample_store"))
    plan = spikes.spike_samples(*tables)._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.rindex("array_sort(") < plan.index("Generate explode(") < plan.index("Window [")


def test_top_k_limits_before_the_shuffle(spark, sf001):
    plan = plan_of(jobs.latest_activity_load(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("name", ["daily_stress", "weekly_zone_volume", "activity_detail", "dedupe_activity_batch",
                                  "athlete_hr_profile", "training_monotony", "weekly_load_vs_recovery",
                                  "fitness_fatigue"])
def test_results_do_not_depend_on_partitioning(spark, sf001, name):
    def rows():
        df = getattr(jobs, name)(spark, sf001)
        return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = rows()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_month_partitioned_samples_are_pruned(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from stridelake.sources.tables import activity_month, read_table
    tables = str(tmp_path)
    for name in ("activity_store", "athletes"):
        read_table(spark, sf001, name).write.parquet(f"{tables}/{name}.parquet")
    (read_table(spark, sf001, "sample_store").withColumn("activity_month", activity_month(F.col("activity_id")))
     .write.partitionBy("activity_month").parquet(f"{tables}/sample_store.parquet"))
    for name, args in [("daily_stress", ("2025-09-01", "2025-09-30")), ("distance_deltas", ())]:
        partitioned = getattr(jobs, name)(spark, tables, *args)
        assert "PartitionFilters: [isnotnull(activity_month" in plan_of(partitioned)
        flat = getattr(jobs, name)(spark, sf001, *args)
        assert sorted(map(tuple, partitioned.collect())) == sorted(map(tuple, flat.collect()))


@pytest.mark.parametrize("name", ["daily_stress", "activities_in_period", "distance_deltas", "late_arrivals",
                                  "sample_rate_check", "activity_detail", "period_kpis_all_presets",
                                  "fitness_fatigue", "validate_sleep_files"])
def test_results_do_not_depend_on_the_session_time_zone(spark, sf001, name):
    def rows():
        return sorted(map(tuple, getattr(jobs, name)(spark, sf001).collect()))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        far = rows()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert far == rows()
