"""Physical-plan properties the jobs rely on for scale."""

import datetime as dt
from barsmith.plans import analytics
from barsmith.session import prepare
from barsmith.sources.store import Store
from barsmith.sources.tables import SCHEMAS


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_indicators_use_one_shuffle_and_no_python(spark, data_dir):
    plan = plan_text(analytics.tech_indicators(spark, str(data_dir / "sf0.01")))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_report_limits_history_per_symbol_before_the_shuffle(spark, data_dir):
    plan = plan_text(analytics.watchlist_report(spark, str(data_dir / "sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_curated_year_reads_open_only_their_years(spark, data_dir, scratch_dir):
    store = Store(spark, str(scratch_dir / "store"))
    store.import_folder(str(data_dir / "sf0.01"), ("curated_bars",))
    columns = ["provider", "provider_symbol", "trading_date"]
    adopted = plan_text(store.read_curated_since(2026).select(*columns))
    assert "GreaterThanOrEqual(trading_date,2026-01-01)" in adopted
    assert "ReadSchema: struct<provider:string,provider_symbol:string,trading_date:date>" in adopted
    before = sorted(map(tuple, store.read("curated_bars").select(*columns).collect()))
    for years in ([2025, 2026], [2026]):
        store.publish_years("curated_bars", store.write_years("curated_bars", store.read_curated_years(years), years), years)
    again = Store(spark, store.root)
    assert sorted(map(tuple, again.read("curated_bars").select(*columns).collect())) == before
    files = again.read_curated_years([2026]).inputFiles()
    assert {f.split("/")[-2] for f in files if "trading_year" in f} == {"trading_year=2026"}
    assert len({f.split("/")[-3] for f in files if "trading_year" in f}) == 1


def one_download(spark):
    """A made-up landing and its lines."""
    landing = [(1, "daybar", "aaa_us_d.csv", dt.datetime(2024, 1, 3, 20), 50)]
    lines = [(1, "aaa_us_d.csv", 1, "Date,Open,High,Low,Close,Volume"), (1, "aaa_us_d.csv", 2, "2024-01-02,1,2,1,1.5,10")]
    return spark.createDataFrame(landing, SCHEMAS["quote_landings"]), spark.createDataFrame(lines, SCHEMAS["quote_lines"])


def test_tasks_get_little_of_the_price_lines(spark):
    """Lines take far more memory than their files do, so Spark's default sizes are too large for them."""
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "128m")
    prepare(spark)
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "8m"
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "16m"
