"""Import of a raw text delivery, whose lines hold fields separated by '::'."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.catalog import parse_movies
from reelrank.session import work_path
from reelrank.sources.tables import ServiceTables

#: Fields of each file, in order, with their types; text is kept as written.
FILES = {
    "ratings.dat": {"user_id": "bigint", "item_id": "bigint", "rating": "double", "timestamp": "bigint"},
    "users.dat": {"user_id": "bigint", "gender": "string", "age": "int", "occupation": "int", "zip_code": "string"},
    "movies.dat": {"item_id": "bigint", "title": "string", "genres": "string"},
}


def _field(position: int, kind: str) -> tuple[Column, Column]:
    """A field as its type, and whether it is well formed."""
    text = F.get(F.col("_fields"), F.lit(position))
    if kind == "string":
        return text, text.isNotNull()
    text = F.trim(text)
    fraction = r"(\.[0-9]+)?" if kind == "double" else ""
    value = F.when(text.rlike(rf"\A-?[0-9]+{fraction}\z"), text).try_cast(kind)
    return value, (value.isNotNull() | (text == "")) if kind == "double" else value.isNotNull()


def parse_lines(lines: DataFrame, file: str) -> DataFrame:
    """The lines of ``file`` with their typed fields and ``reason``, which is null for accepted lines."""
    cut = lines.where(F.col("file") == file).withColumn("_fields", F.split(F.regexp_replace("line", r"\r\z", ""), "::", -1))
    fields = {name: _field(i, kind) for i, (name, kind) in enumerate(FILES[file].items())}
    good = F.lit(True)
    for _, well_formed in fields.values():
        good &= F.coalesce(well_formed, F.lit(False))
    reason = (F.when(F.coalesce(F.size("_fields"), F.lit(0)) != len(fields), "field_count")
              .when(~good, "malformed_number"))
    return cut.select("line_id", "file", "line", *[value.alias(name) for name, (value, _) in fields.items()], reason.alias("reason"))


def import_raw_dump(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Typed ratings of a raw delivery, one row per accepted line.

    Ratings, viewers, movies (with genre list and release year) and the
    rejected lines with their reason are written under ``out_dir``.
    """
    lines = ServiceTables(spark, root).table("dump_lines")
    out = out_dir or work_path(spark, "raw-import")
    rejected = lines.where(~F.coalesce(F.col("file").isin(*FILES), F.lit(False))).select(
        "line_id", "file", "line", F.lit("unknown_file").alias("reason"))
    for file in FILES:
        parsed = parse_lines(lines, file)
        accepted = parsed.where("reason is null").select("line_id", *FILES[file])
        if file == "movies.dat":
            accepted = parse_movies(accepted)
        accepted.write.mode("overwrite").parquet(f"{out}/{file.removesuffix('.dat')}")
        rejected = rejected.unionByName(parsed.where("reason is not null").select("line_id", "file", "line", "reason"))
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    return spark.read.parquet(f"{out}/ratings")


IMPORT_RAW_DUMP_SQL = r"""
WITH cut AS (SELECT line_id, string_split(regexp_replace(line, '\r$', ''), '::') AS f FROM dump_lines WHERE file = 'ratings.dat'),
four AS (SELECT line_id, trim(f[1], ' ') AS u, trim(f[2], ' ') AS i, trim(f[3], ' ') AS r, trim(f[4], ' ') AS t
         FROM cut WHERE len(f) = 4)
SELECT line_id, TRY_CAST(u AS BIGINT) AS user_id, TRY_CAST(i AS BIGINT) AS item_id, TRY_CAST(r AS DOUBLE) AS rating,
       TRY_CAST(t AS BIGINT) AS timestamp
FROM four
WHERE regexp_full_match(u, '-?[0-9]+') AND regexp_full_match(i, '-?[0-9]+') AND regexp_full_match(t, '-?[0-9]+')
  AND regexp_full_match(r, '(-?[0-9]+([.][0-9]+)?)?')
  AND TRY_CAST(u AS BIGINT) IS NOT NULL AND TRY_CAST(i AS BIGINT) IS NOT NULL AND TRY_CAST(t AS BIGINT) IS NOT NULL"""
