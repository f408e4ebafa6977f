"""The pipeline's own table folder.

Layout under one root folder (on shared storage):

* ``raw_bars/`` and ``refused_lines/``, partitioned by ``run_id`` and only ever appended to;
* ``curated_bars/`` and ``price_periods/``, one folder per merge with a partition for each
  trading year it changed; a year's rows are those of its newest committed folder;
* ``staging_bars/`` and ``run_symbol_log/``, of which a run replaces its own part only, and tables
  that streams keep by a hash of their key; a part's rows are those of its newest committed folder;
* small control tables (watchlist, load marks, run log) written as numbered versions
  ``<name>/v000001/``.

A version becomes visible only when a row for it is appended to ``_commits``, after its
data is complete; all years of a merge share one row. A writer that stops midway leaves
the old version in place. Tables of a flat export are adopted where they lie: they count as
the first version and are never written to.

Nothing is deleted: superseded versions stay until an operator prunes them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.sources.tables import RUN_PART_TABLES, RUN_TABLES, SCHEMAS, YEAR_TABLES, empty_table, read_table


_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("years", T.ArrayType(T.IntegerType())),
        T.StructField("parts", T.MapType(T.StringType(), T.StringType())),
    ]
)


class Store:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # latest committed version per table; loaded from ``_commits`` once, then kept
        # current by this writer (one writer per store at a time)
        self._versions: dict[str, tuple[int, str]] | None = None
        # folders of tables kept by year, in commit order, each with its years (none: an adopted flat table)
        self._by_year: dict[str, list[tuple[str, list[int] | None]]] = {name: [] for name in YEAR_TABLES}
        # newest folder of each part (empty text: no rows), for tables replaced part by part
        self._parts: dict[str, dict[str, str]] = {}

    # ---- paths
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def work_path(self, label: str) -> str:
        return f"{self.root}/_work/{label}-{uuid.uuid4().hex[:8]}"

    # ---- commit log of versioned tables
    def _commits(self) -> DataFrame | None:
        if not self._has_files(f"{self.root}/_commits"):
            return None
        return self.spark.read.schema(_COMMIT_SCHEMA).parquet(f"{self.root}/_commits")

    def _load_commits(self) -> dict[str, tuple[int, str]]:
        if self._versions is None:
            commits = self._commits()
            self._versions = {}
            if commits is not None:
                newest = F.max_by(F.struct("version", "path"), "version").alias("v")
                rows = commits.groupBy("table_name").agg(newest).collect()
                self._versions = {r["table_name"]: (r["v"]["version"], r["v"]["path"]) for r in rows}
                for r in commits.where(F.col("table_name").isin(*YEAR_TABLES)).orderBy("version").collect():
                    self._by_year[r["table_name"]].append((r["path"], r["years"]))
                for r in commits.where(F.col("parts").isNotNull()).orderBy("version").collect():
                    self._parts.setdefault(r["table_name"], {}).update(r["parts"])
        return self._versions

    def _latest(self, name: str) -> tuple[int, str | None]:
        return self._load_commits().get(name, (0, None))

    def _commit(
        self, name: str, version: int, path: str, years: list[int] | None = None, parts: dict[str, str] | None = None
    ) -> None:
        versions = self._load_commits()
        # literals, so that the row is written without a Python worker
        values = (
            F.lit(name),
            F.lit(version),
            F.lit(path),
            F.lit(dt.datetime.now(dt.timezone.utc)),
            F.array(*map(F.lit, years)) if years is not None else F.lit(None),
            F.create_map(*[F.lit(x) for item in parts.items() for x in item]) if parts is not None else F.lit(None),
        )
        row = [value.cast(field.dataType).alias(field.name) for value, field in zip(values, _COMMIT_SCHEMA)]
        self.spark.range(0, 1, 1, 1).select(*row).write.mode("append").parquet(f"{self.root}/_commits")
        versions[name] = (version, path)
        if name in YEAR_TABLES:
            self._by_year[name].append((path, years))
        self._parts.setdefault(name, {}).update(parts or {})

    def _has_files(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath)

    # ---- reads
    def read(self, name: str) -> DataFrame:
        """Current contents of a table, always with its declared schema."""
        if name in YEAR_TABLES:
            return self._read_by_year(name, lambda _: True, None)
        if name in RUN_PART_TABLES:
            own = self.read_parts(name, SCHEMAS[name])
            return own.unionByName(self._adopted(name).where(~F.col("run_id").isin(list(self._parts.get(name, ())))))
        _, path = self._latest(name)
        kept = self.spark.read.schema(SCHEMAS[name]).parquet(path) if path else empty_table(self.spark, name)
        if name in RUN_TABLES and self._has_files(self.path(name)):
            own = self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name)).select(*SCHEMAS[name].fieldNames())
            return kept.unionByName(own) if path else own
        return kept

    def _read_by_year(self, name: str, wanted, dates: Column | None) -> DataFrame:
        """Rows of the years that ``wanted`` accepts; ``dates`` says the same of a date.

        Only the newest folder of each year is opened. An adopted table holds the years
        that no merge has written yet.
        """
        self._load_commits()
        newest: dict[int, str] = {}
        flat = None
        for path, years in self._by_year[name]:
            if years is None:
                flat = path
            newest.update({y: f"{path}/trading_year={y}" for y in years or ()})
        schema = SCHEMAS[name]
        paths = [path for year, path in sorted(newest.items()) if wanted(year)]
        parts = [self.spark.read.schema(schema).parquet(*paths)] if paths else []
        if flat:
            rest = self.spark.read.schema(schema).parquet(flat)
            rest = rest if dates is None else rest.where(dates)
            parts.append(rest.where(~F.year("trading_date").isin(list(newest))) if newest else rest)
        return reduce(DataFrame.unionByName, parts) if parts else empty_table(self.spark, name)

    def read_years(self, name: str, years: list[int]) -> DataFrame:
        """Rows of the given trading years only, of a table kept by year."""
        if not years:
            return empty_table(self.spark, name)
        span = F.col("trading_date").between(dt.date(min(years), 1, 1), dt.date(max(years), 12, 31))
        return self._read_by_year(name, set(years).__contains__, span & F.year("trading_date").isin(years))

    def read_curated_years(self, years: list[int]) -> DataFrame:
        return self.read_years("curated_bars", years)

    def read_curated_since(self, year: int | None) -> DataFrame:
        """Curated rows of trading years from ``year`` on; all of them without a year."""
        if year is None:
            return self.read("curated_bars")
        return self._read_by_year("curated_bars", lambda y: y >= year, F.col("trading_date") >= dt.date(year, 1, 1))

    def read_run(self, name: str, run_id: str) -> DataFrame:
        """One run's rows of a table that is replaced run by run."""
        self._load_commits()
        if run_id in self._parts.get(name, ()):
            return self.read_parts(name, SCHEMAS[name], [run_id])
        return self._adopted(name).where(F.col("run_id") == run_id)

    def _adopted(self, name: str) -> DataFrame:
        """Rows of the flat export that a table replaced run by run started from, without repeated rows."""
        flat = self._load_commits().get(f"{name}/adopted")
        return self.spark.read.schema(SCHEMAS[name]).parquet(flat[1]).dropDuplicates() if flat else empty_table(self.spark, name)

    def read_parts(self, name: str, schema: T.StructType, only: list[str] | None = None) -> DataFrame:
        """Newest rows of the parts in ``only``, or of all parts."""
        self._load_commits()
        newest = self._parts.get(name, {})
        paths = sorted(path for part, path in newest.items() if path and (only is None or part in only))
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def has(self, name: str) -> bool:
        return self._latest(name)[1] is not None or name in RUN_TABLES and self._has_files(self.path(name))

    # ---- writes
    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new version of a small table and commit it; returns the re-read table."""
        version, _ = self._latest(name)
        path = f"{self.path(name)}/v{version + 1:06d}-{uuid.uuid4().hex[:6]}"
        df.select(*SCHEMAS[name].fieldNames()).write.mode("errorifexists").parquet(path)
        self._commit(name, version + 1, path)
        return self.spark.read.schema(SCHEMAS[name]).parquet(path)

    def replace_run(self, name: str, run_id: str, rows: DataFrame) -> DataFrame:
        """Replace one run's rows and leave those of all other runs where they are; returns them re-read."""
        version, _ = self._latest(name)
        path = f"{self.path(name)}/v{version + 1:06d}-{uuid.uuid4().hex[:6]}"
        rows.select(*SCHEMAS[name].fieldNames()).write.parquet(path)
        self._commit(name, version + 1, path, parts={run_id: path})
        return self.spark.read.schema(SCHEMAS[name]).parquet(path)

    def replace_parts(self, name: str, rows: DataFrame, part: Column, replaced: list[int]) -> None:
        """Replace the parts numbered in ``replaced``, all at once; ``part`` numbers a row's part.

        A replaced part without rows becomes empty.
        """
        version, _ = self._latest(name)
        path = f"{self.path(name)}/v{version + 1:06d}-{uuid.uuid4().hex[:6]}"
        rows.withColumn("part", part).hint("rebalance", "part").write.partitionBy("part").parquet(path)
        folders = {n: f"{path}/part={n}" for n in replaced}
        self._commit(name, version + 1, path, parts={str(n): f if self._has_files(f) else "" for n, f in folders.items()})

    def write_extra(self, name: str, df: DataFrame, tag: int | str = "") -> DataFrame:
        """Write a new committed version of a table outside the standard set (its own schema)."""
        version, _ = self._latest(name)
        path = f"{self.path(name)}/v{version + 1:06d}-{tag}-{uuid.uuid4().hex[:6]}"
        df.write.mode("errorifexists").parquet(path)
        self._commit(name, version + 1, path)
        return self.spark.read.schema(df.schema).parquet(path)

    def read_versions(self, name: str) -> DataFrame:
        """Rows of all committed versions of an extra table, for tables kept as a first version and its changes."""
        paths = [r["path"] for r in self._commits().where(F.col("table_name") == name).orderBy("version").collect()]
        return self.spark.read.schema(self.spark.read.parquet(paths[0]).schema).parquet(*paths)

    def current_path(self, name: str) -> str | None:
        return self._latest(name)[1]

    def read_extra(self, name: str, schema: T.StructType) -> DataFrame:
        _, path = self._latest(name)
        if path is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def append_run(self, name: str, rows: DataFrame) -> None:
        """Append to a table kept by run; each run's rows land in its own ``run_id`` partition."""
        rows.select(*SCHEMAS[name].fieldNames()).write.mode("append").partitionBy("run_id").parquet(self.path(name))

    def write_years(self, name: str, rows: DataFrame, years: list[int]) -> str:
        """Write the new rows of ``years`` (each has some) to a folder of their own; nothing is visible yet.

        Rows are dealt out by year and symbol, so a year's files follow its size, not the
        number of tasks.
        """
        version, _ = self._latest(name)
        path = f"{self.path(name)}/v{version + 1:06d}-{uuid.uuid4().hex[:6]}"
        out = rows.select(*SCHEMAS[name].fieldNames()).withColumn("trading_year", F.year("trading_date"))
        out = out.where(F.col("trading_year").isin(years)).hint("rebalance", "trading_year")
        out.sortWithinPartitions("trading_year", "provider", "provider_symbol", "trading_date").write.partitionBy(
            "trading_year"
        ).parquet(path)
        return path

    def publish_years(self, name: str, path: str, years: list[int]) -> None:
        """Make all years written to ``path`` current at once, by one commit row."""
        version, _ = self._latest(name)
        self._commit(name, version + 1, path, years)

    # ---- bootstrap
    def import_folder(self, base: str, names: tuple[str, ...]) -> None:
        """Start from a flat export (``<base>/<name>.parquet``), read in place.

        Control tables are small and may repeat whole rows, so those are copied once without
        the repeats; keyed upserts then see one row per key. The symbol log grows with every
        run and is read in place too, since a run writes only its own part.
        """
        for name in names:
            if name in RUN_PART_TABLES:
                self._commit(f"{name}/adopted", 1, f"{base}/{name}.parquet")
                continue
            if name in ("raw_bars", "curated_bars"):
                self._commit(name, 1, f"{base}/{name}.parquet")
            else:
                self.replace(name, read_table(self.spark, base, name).dropDuplicates())


def open_store(spark: SparkSession, root: str) -> Store:
    return Store(spark, root)
