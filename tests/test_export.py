"""Export by trading year: exact round trip, and only changed years are rewritten."""

import os

from pyspark.sql import functions as F

from barsmith.plans.export import export_by_year, read_export
from barsmith.sources.tables import read_table


def files_of(folder):
    out = {}
    for root, _, names in os.walk(folder):
        for n in names:
            if n.endswith(".parquet"):
                out[os.path.join(root, n)] = os.stat(os.path.join(root, n)).st_mtime_ns
    return out


def test_round_trip_and_partial_rewrite(spark, data_dir, scratch_dir):
    cur = read_table(spark, str(data_dir / "sf0.01"), "curated_bars")
    target = str(scratch_dir / "by_year")
    years = export_by_year(spark, cur, target)
    back = read_export(spark, target)
    assert sorted(years) == sorted(r[0] for r in cur.select(F.year("trading_date")).distinct().collect())
    assert back.exceptAll(cur).count() == 0 and cur.exceptAll(back).count() == 0

    before = files_of(target)
    last = max(years)
    changed = cur.withColumn("close", F.when(F.year("trading_date") == last, F.col("close") + 1).otherwise(F.col("close")))
    previous = read_export(spark, target)
    written = export_by_year(spark, changed, target, previous=previous)
    assert written == [last]
    after = files_of(target)
    untouched = {p: t for p, t in before.items() if f"trading_year={last}" not in p}
    assert all(after.get(p) == t for p, t in untouched.items())
    again = read_export(spark, target)
    assert again.exceptAll(changed).count() == 0 and changed.exceptAll(again).count() == 0
