"""Results that must stay right when a job runs again: published tables, staged batches, samples and forecasts."""

from strata.plans import gold, trip_reports, trips


def test_single_builds_keep_all_gold_tables_readable(spark, sf001, tmp_path):
    root = str(tmp_path)
    gold.refresh_gold(spark, sf001, gold_root=root)
    before = {name: gold.read_gold(spark, root, name).count() for name in gold.GOLD_TABLES}
    for build in (trips.build_trip_fact, trips.build_holiday_dim, gold.build_lookup_dims):
        build(spark, sf001, gold_root=root)
        assert {name: gold.read_gold(spark, root, name).count() for name in gold.GOLD_TABLES} == before


def test_sample_does_not_depend_on_how_files_are_split(spark, sf001):
    key = "spark.sql.files.maxPartitionBytes"
    usual = spark.conf.get(key)
    whole = trip_reports.stratified_trip_sample(spark, sf001, 0.05).collect()
    try:
        spark.conf.set(key, "100k")
        split = trip_reports.stratified_trip_sample(spark, sf001, 0.05).collect()
    finally:
        spark.conf.set(key, usual)
    assert sorted(map(str, whole)) == sorted(map(str, split)) and whole


def test_payment_mix_can_be_stored(spark, sf001, tmp_path):
    mix = trip_reports.payment_mix_monthly(spark, sf001)
    mix.write.parquet(f"{tmp_path}/mix")
    assert spark.read.parquet(f"{tmp_path}/mix").count() == mix.count()
