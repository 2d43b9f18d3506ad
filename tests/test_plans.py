"""Physical plans: pruned scans, pushed filters, no row-at-a-time Python."""

from conftest import data_dir
from pyspark.sql import functions as F

from marketlake import jobs
from marketlake.operators import report as report_ops
from marketlake.sources.archives import period_filter, scan_archives
from marketlake.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_price_queries_stay_in_the_jvm(spark):
    tables = data_dir("sf0.001")
    for name in ["daily_returns", "monthly_ohlcv", "top_movers_daily", "price_history_build", "trading_day_gaps"]:
        df = getattr(jobs, "_returns" if name == "daily_returns" else name)(spark, tables)
        plan = plan_of(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_returns_read_only_the_columns_they_use(spark):
    plan = plan_of(jobs.daily_returns(spark, data_dir("sf0.001")))
    read = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert read and all("adj_close" not in line for line in read)


def test_period_and_collection_filters_reach_the_scan(spark):
    tables = data_dir("sf0.001")
    archives = period_filter(scan_archives(read_table(spark, tables, "filing_archives")), "2025", "TW1")
    scan = [line for line in plan_of(archives).splitlines() if "FileScan parquet" in line][0]
    assert "StringContains(path,/2025/TW1/)" in scan
    store = read_table(spark, tables, "filing_store").where(F.col("collection") == "idx_lapkeu2025TW1")
    scan = [line for line in plan_of(store).splitlines() if "FileScan parquet" in line][0]
    assert "EqualTo(collection,idx_lapkeu2025TW1)" in scan


def test_winner_choice_combines_before_the_shuffle(spark):
    plan = plan_of(jobs.filing_facts(spark, data_dir("sf0.001")))
    assert "partial_max_by" in plan


def test_store_collection_reads_prune_partitions(spark, scratch):
    from marketlake.sinks.tables import replace_partitions
    from marketlake.sources.store import read_filing_store

    store = read_table(spark, data_dir("sf0.001"), "filing_store")
    replace_partitions(store, f"{scratch}/store", ["collection"])
    one = read_filing_store(spark, f"{scratch}/store", collection="idx_lapkeu2025TW1")
    scan = [line for line in plan_of(one).splitlines() if "FileScan parquet" in line][0]
    assert "PartitionFilters: [isnotnull(collection" in scan and "idx_lapkeu2025TW1" in scan
    assert one.count() == store.where(F.col("collection") == "idx_lapkeu2025TW1").count()


def test_report_queries_carry_only_their_own_facts(spark):
    tables = data_dir("sf0.001")
    wanted = set(report_ops.FACT_COLUMNS.values())
    rows = jobs._filings_with_columns(spark, tables).select(F.map_keys("facts").alias("keys")).collect()
    carried = {key for row in rows for key in row["keys"] or []}
    assert carried and carried <= wanted
    plan = plan_of(jobs.facts_to_columns(spark, tables))
    scan = plan[plan.index("Scan parquet") :]
    assert "map_filter" in scan


def test_filings_with_some_facts_equal_those_with_all(spark):
    tables = data_dir("odd")
    some = report_ops.facts_to_columns(jobs._filings_with_columns(spark, tables))
    everything = report_ops.facts_to_columns(jobs._filings(spark, tables))
    assert sorted(map(str, some.collect())) == sorted(map(str, everything.collect()))
