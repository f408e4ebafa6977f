"""A compact archive of the landing area, and the way back.

Every download repeats the whole history of its file, so nearly all of its lines are known
already. The archive stores each distinct line text of a file once, numbered in text order
(dated lines: by date), and writes a download as a few runs of consecutive numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.session import materialize

FILE = ["provider", "file_name"]


def archive(landings: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``texts (text_id, provider, file_name, line)`` and ``runs (landing_id, line_no, text_id, length)``.

    A run says that from ``line_no`` on, ``length`` lines have the texts from ``text_id`` on.
    Lines without a landing are left out.
    """
    owned = lines.select("landing_id", "line_no", "line").join(landings.select("landing_id", *FILE), "landing_id")
    order = [*FILE, "line"]
    texts = owned.select(*order).distinct().repartitionByRange(*order).sortWithinPartitions(*order)
    texts = materialize(texts.select(F.monotonically_increasing_id().alias("text_id"), *order), "archive-texts")

    by_line = Window.partitionBy("landing_id").orderBy("line_no")
    follows = (F.col("text_id") == F.lag("text_id").over(by_line) + 1) & (F.col("line_no") == F.lag("line_no").over(by_line) + 1)
    numbered = owned.join(texts, order).select("landing_id", "line_no", "text_id", (~F.coalesce(follows, F.lit(False))).alias("opens"))
    runs = (
        numbered.withColumn("run", F.count_if("opens").over(by_line))
        .groupBy("landing_id", "run")
        .agg(F.min("line_no").alias("line_no"), F.min("text_id").alias("text_id"), F.count("*").alias("length"))
    )
    return texts, materialize(runs.drop("run"), "archive-runs")


def restore(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """``landing_id, line_no, text_id, line`` of every archived download."""
    steps = runs.select("landing_id", "line_no", "text_id", F.explode(F.sequence(F.lit(0), F.col("length").cast("int") - 1)).alias("step"))
    places = steps.select("landing_id", (F.col("line_no") + F.col("step")).alias("line_no"), (F.col("text_id") + F.col("step")).alias("text_id"))
    return places.join(texts.select("text_id", "line"), "text_id").select("landing_id", "line_no", "text_id", "line")


def archived_landings(landings: DataFrame, restored: DataFrame) -> DataFrame:
    """One row per landing: its restored ``lines``, how many texts were new in it, and a digest of its text.

    A text is new in the first landing of its file that holds it, by ``landed_at``, then ``landing_id``.
    """
    arrival = F.struct("landed_at", "landing_id")
    first = restored.join(landings.select("landing_id", "landed_at"), "landing_id").groupBy("text_id").agg(F.min(arrival).alias("first"))
    new = first.groupBy(F.col("first.landing_id").alias("landing_id")).agg(F.count("*").alias("new_lines"))
    whole = restored.groupBy("landing_id").agg(
        F.count("*").alias("lines"), F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("content")
    )
    digest = F.sha2(F.coalesce(F.array_join("content.line", "\n"), F.lit("")), 256)
    zero = F.lit(0).cast("long")
    return (
        landings.select("landing_id", *FILE)
        .join(whole, "landing_id", "left")
        .join(new, "landing_id", "left")
        .select(
            "landing_id", *FILE, F.coalesce("lines", zero).alias("lines"), F.coalesce("new_lines", zero).alias("new_lines"),
            digest.alias("content_sha256"),
        )
    )


ARCHIVE_LANDINGS_SQL = """
WITH l AS (
  SELECT g.landing_id, g.provider, g.file_name, g.landed_at, q.line_no, q.line
  FROM quote_landings g JOIN quote_lines q ON q.landing_id = g.landing_id
), first AS (
  SELECT provider, file_name, line, arg_min(landing_id, (landed_at, landing_id)) AS landing_id FROM l GROUP BY 1, 2, 3
), new AS (SELECT landing_id, COUNT(*) AS new_lines FROM first GROUP BY 1
), whole AS (
  SELECT landing_id, COUNT(*) AS lines, string_agg(line, chr(10) ORDER BY line_no) AS content FROM l GROUP BY 1
)
SELECT g.landing_id, g.provider, g.file_name, coalesce(w.lines, 0) AS lines, coalesce(n.new_lines, 0) AS new_lines,
       sha256(coalesce(w.content, '')) AS content_sha256
FROM quote_landings g LEFT JOIN whole w USING (landing_id) LEFT JOIN new n USING (landing_id)
"""
