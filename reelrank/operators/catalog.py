"""Catalog operators: parsing movies, their statistics and popularity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.columns import multi_hot, parse_genres, title_year
from reelrank.operators.ordering import top_k_per_group


def parse_movies(movies: DataFrame) -> DataFrame:
    """Typed catalog: item_id, title as written, genres as a list, release year."""
    return movies.select(
        "item_id",
        "title",
        parse_genres("genres").alias("genres"),
        title_year("title").alias("year"),
    )


def extract_year(movies: DataFrame) -> DataFrame:
    """item_id, title and the year taken from the bracketed digits ending the title."""
    return movies.select("item_id", "title", title_year("title").alias("year"))


def multi_hot_genres(parsed: DataFrame, vocab: list[str]) -> DataFrame:
    """item_id, genres and an 0/1 int vector over the vocabulary in slot order."""
    return parsed.select("item_id", "genres", multi_hot("genres", vocab).alias("genre_vector"))


def normalize_year(parsed: DataFrame, lo: int = 1919, hi: int = 2000, missing: int | None = None) -> DataFrame:
    """item_id, year and (y - lo) / max(hi - lo, 1), imputing ``missing`` for years <= 0."""
    return parsed.select("item_id", "year", year_norm(F.col("year"), lo, hi, missing).alias("year_norm"))


def year_norm(year, lo: int = 1919, hi: int = 2000, missing: int | None = None):
    missing = lo if missing is None else missing
    y = F.when(year > 0, year).otherwise(F.lit(missing)).cast("double")
    return (y - F.lit(float(lo))) / F.lit(float(max(hi - lo, 1)))


def rating_stats(ratings: DataFrame) -> DataFrame:
    """Per item: count and mean (4 decimals) of non-null ratings.

    A grouped aggregate with partial aggregation before the shuffle, so a
    popular movie costs one partial row per map task.
    """
    return (ratings.filter(F.col("rating").isNotNull())
            .groupBy("item_id")
            .agg(F.round(F.avg("rating"), 4).alias("avg_rating"),
                 F.count(F.lit(1)).alias("num_ratings")))


def item_catalog(parsed: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every catalog movie with its mean rating and rating count (0.0 and 0 when unrated)."""
    stats = rating_stats(ratings)
    return (parsed.join(stats, "item_id", "left")
            .select("item_id", "title", "genres", "year",
                    F.coalesce("avg_rating", F.lit(0.0)).alias("avg_rating"),
                    F.coalesce("num_ratings", F.lit(0)).cast("long").alias("num_ratings")))


def max_value(df: DataFrame, col: str, default=0):
    """A single aggregate brought to the Spark driver: one value, bounded by construction."""
    v = df.agg(F.max(col).alias("m")).first()["m"]
    return default if v is None else v


def normalize_popularity(catalog: DataFrame) -> DataFrame:
    """item_id, num_ratings and ln(1+n)/ln(1+max n), 0.0 everywhere when max n is 0."""
    m = float(max_value(catalog, "num_ratings", 0))
    pop = F.log1p(F.col("num_ratings").cast("double")) / F.log1p(F.lit(m)) if m > 0 else F.lit(0.0)
    return catalog.select("item_id", "num_ratings", pop.alias("pop_norm"))


def popular_items(catalog: DataFrame, n: int = 500) -> DataFrame:
    """The n most-rated movies (ties by item_id) with their metadata and a 1-based rank.

    A global top-n: Spark plans ``TakeOrderedAndProject``-style partial
    top-n per task, so only n rows per task reach the final ordering.
    """
    top = catalog.orderBy(F.desc("num_ratings"), F.asc("item_id")).limit(n)
    ranked = top_k_per_group(top.withColumn("_all", F.lit(0)), ["_all"],
                             [F.desc("num_ratings"), F.asc("item_id")], n, "rank")
    return ranked.select("rank", "item_id", "title", "genres", "year", "avg_rating", "num_ratings")


__all__ = [
    "extract_year",
    "item_catalog",
    "max_value",
    "multi_hot_genres",
    "normalize_popularity",
    "normalize_year",
    "parse_movies",
    "popular_items",
    "rating_stats",
    "year_norm",
]
