"""Alarms for watched files that have stopped arriving, kept current as landings stream in.

Landings may come in any order, and a late one can disprove an alarm, so no arrival is
dropped for being late. Each batch writes its arrivals, its clock and the alarms it changed
under its batch id, with overwrite: a batch repeated after a stop replaces what it wrote, and every
alarm is raised once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.functions.text import CACHE_MIN_BYTES
from barsmith.operators.watchlist import active_rows, symbol_files
from barsmith.sources.tables import read_table
from barsmith.streaming.landing_stream import FILE_KEY, table_stream

SILENCE = "INTERVAL 7 DAYS"
ALARM_KEY = [*FILE_KEY, "silent_since"]


def silent_files(arrivals: DataFrame, clock: DataFrame) -> DataFrame:
    """One row per alarm: an arrival that no other follows for seven days, which are over.

    ``arrivals`` has ``provider, file_name, landed_at``, ``clock`` rows of ``now``, of which the
    greatest counts. ``resumed_at`` is the file's next arrival, null while it is silent.
    """
    following = F.lead("landed_at").over(Window.partitionBy(*FILE_KEY).orderBy("landed_at"))
    due = F.col("landed_at") + F.expr(SILENCE)
    gaps = arrivals.select(*FILE_KEY, "landed_at").distinct().withColumn("resumed_at", following)
    gaps = gaps.where(F.col("resumed_at").isNull() | (F.col("resumed_at") > due))
    now = F.broadcast(clock.agg(F.max("now").alias("now")))  # one row
    return gaps.join(now, F.col("now") > due).select(
        *FILE_KEY, F.col("landed_at").alias("silent_since"), due.alias("alarm_at"), "resumed_at"
    )


class SilentFileWatch:
    """``foreachBatch`` handler that keeps the alarms of watched files under ``root``."""

    def __init__(self, spark: SparkSession, watchlist: DataFrame, root: str):
        self.spark = spark
        self.watched = symbol_files(active_rows(watchlist)).select(*FILE_KEY).distinct()
        self.root = root.rstrip("/")

    def stored(self, name: str, schema: str, before: int | None = None) -> DataFrame:
        """Rows of all batches, or of those before one."""
        rows = self.spark.read.schema(f"{schema}, batch_id long").parquet(f"{self.root}/{name}")
        return rows if before is None else rows.where(F.col("batch_id") < before)

    def write(self, name: str, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/{name}/batch_id={batch_id}")

    def alarms(self, before: int | None = None) -> DataFrame:
        """The alarms that all landings so far leave standing."""
        arrivals = self.stored("arrivals", "provider string, file_name string, landed_at timestamp", before)
        return silent_files(arrivals, self.stored("clock", "now timestamp", before))

    def events(self) -> DataFrame:
        """What each batch changed: alarms ``raised``, ``resumed`` (with the file's arrival) or ``withdrawn``."""
        return self.stored("events", "provider string, file_name string, silent_since timestamp, event string, resumed_at timestamp")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        arrived = batch.where(F.col("byte_length") > CACHE_MIN_BYTES).join(self.watched, FILE_KEY, "left_semi")
        self.write("arrivals", arrived.select(*FILE_KEY, "landed_at"), batch_id)
        self.write("clock", batch.agg(F.max("landed_at").alias("now")), batch_id)
        old = self.alarms(before=batch_id).select(*ALARM_KEY, F.col("resumed_at").alias("was"), F.lit(True).alias("old"))
        new = self.alarms(before=batch_id + 1).select(*ALARM_KEY, "resumed_at", F.lit(True).alias("new"))
        event = (
            F.when(F.col("new").isNull(), "withdrawn")
            .when(F.col("old").isNull(), "raised")
            .when(~F.col("was").eqNullSafe(F.col("resumed_at")), "resumed")
        )
        changes = old.join(new, ALARM_KEY, "full_outer").withColumn("event", event).where("event is not null")
        self.write("events", changes.select(*ALARM_KEY, "event", "resumed_at"), batch_id)


def watch_files(spark: SparkSession, folder: str, root: str) -> SilentFileWatch:
    """Process every landing available now, then stop; restartable from its checkpoint."""
    watch = SilentFileWatch(spark, read_table(spark, folder, "watchlist"), root)
    query = (
        table_stream(spark, folder, "quote_landings")
        .writeStream.foreachBatch(watch)
        .option("checkpointLocation", f"{watch.root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return watch


SILENT_FILES_SQL = r"""
WITH w AS (
  SELECT DISTINCT provider,
         replace(lower(regexp_replace(provider_symbol, '^\s+|\s+$', '', 'g')), '.', '_') || '_d.csv' AS file_name
  FROM watchlist WHERE is_active
), a AS (
  SELECT DISTINCT provider, file_name, landed_at FROM quote_landings JOIN w USING (provider, file_name) WHERE byte_length > 100
), g AS (
  SELECT *, lead(landed_at) OVER (PARTITION BY provider, file_name ORDER BY landed_at) AS resumed_at FROM a
)
SELECT provider, file_name, landed_at AS silent_since, landed_at + INTERVAL 7 DAY AS alarm_at, resumed_at
FROM g
WHERE (resumed_at IS NULL OR resumed_at > landed_at + INTERVAL 7 DAY)
  AND (SELECT max(landed_at) FROM quote_landings) > landed_at + INTERVAL 7 DAY
"""
