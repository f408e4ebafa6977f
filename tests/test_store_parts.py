"""Tables that are replaced part by part: other parts stay where they are, and a stopped write is not seen."""

import datetime as dt

from pyspark.sql import functions as F

from barsmith.operators.loading import current_staging
from barsmith.sources.store import Store
from barsmith.sources.tables import SCHEMAS

DAY = dt.datetime(2026, 1, 5, 12)


def log_row(run, symbol, status="success", error=None, at=DAY):
    return (run, "p", symbol, status, at.date(), at.date(), 1, 1, 1, 0, 0, error, at, at)


def staged(run, symbol, at):
    return ("p", symbol, dt.date(2026, 1, 2), 1.0, 1.0, 1.0, 1.0, 1.0, "h", run, at, at, 1)


def test_a_run_replaces_only_its_own_log(spark, tmp_path):
    schema = SCHEMAS["run_symbol_log"]
    given = [log_row("r1", "A"), log_row("r1", "A"), log_row("r2", "A")]  # one row twice
    spark.createDataFrame(given, schema).write.parquet(f"{tmp_path}/in/run_symbol_log.parquet")
    store = Store(spark, f"{tmp_path}/store")
    store.import_folder(f"{tmp_path}/in", ("run_symbol_log",))
    store.replace_run("run_symbol_log", "r2", spark.createDataFrame([log_row("r2", "B")], schema))
    written = store.replace_run("run_symbol_log", "r3", spark.createDataFrame([log_row("r3", "A")], schema))
    assert written.count() == 1  # nothing of earlier runs is written again
    for reader in (store, Store(spark, f"{tmp_path}/store")):
        rows = sorted((r["run_id"], r["provider_symbol"]) for r in reader.read("run_symbol_log").collect())
        assert rows == [("r1", "A"), ("r2", "B"), ("r3", "A")]
        assert reader.read_run("run_symbol_log", "r1").count() == 1
        assert reader.read_run("run_symbol_log", "r9").count() == 0


def test_parts_become_current_together(spark, tmp_path):
    store = Store(spark, f"{tmp_path}/store")
    part = (F.col("n") % 4).cast("int")
    rows = spark.range(8).select(F.col("id").alias("n"), F.lit("old").alias("v"))
    store.replace_parts("sums", rows, part, [0, 1, 2, 3])
    store.replace_parts("sums", rows.where("n = 1").withColumn("v", F.lit("new")), part, [1, 2])
    for reader in (store, Store(spark, f"{tmp_path}/store")):
        found = {(r["n"], r["v"]) for r in reader.read_parts("sums", rows.schema).collect()}
        assert found == {(0, "old"), (4, "old"), (3, "old"), (7, "old"), (1, "new")}
        assert reader.read_parts("sums", rows.schema, ["2"]).count() == 0


def test_current_staging_is_each_symbols_last_rebuild(spark):
    later = DAY + dt.timedelta(days=1)
    rows = [staged("r1", "A", DAY), staged("r1", "B", DAY), staged("r1", "C", DAY), staged("r2", "A", later)]
    log = [
        log_row("r1", "A"),
        log_row("r2", "A", at=later),
        log_row("r2", "B", "failed", "bad_price: a price is not above zero", later),  # empties staging
        log_row("r2", "C", "failed", "no_file: no file landed", later),  # never reaches staging
    ]
    now = current_staging(spark.createDataFrame(rows, SCHEMAS["staging_bars"]), spark.createDataFrame(log, SCHEMAS["run_symbol_log"]))
    assert sorted((r["provider_symbol"], r["run_id"]) for r in now.collect()) == [("A", "r2"), ("C", "r1")]
