"""Side-feature vectors and offline user profiles.

Vectors are Spark arrays of doubles built from built-in expressions, so the
whole encoding stays in generated JVM code.  Catalog-wide maxima are one-row
aggregates joined back in the same plan rather than values pulled to the
Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.columns import (
    AGE_CODES,
    NUM_OCCUPATIONS,
    age_bucket,
    gender_code,
    multi_hot,
    one_hot,
    zip_prefix,
)
from reelrank.operators.catalog import year_norm


def encode_users(viewers: DataFrame) -> DataFrame:
    """user_id, gender, age_bucket, occupation (raw, null as 0) and zip_prefix as ints."""
    return viewers.select(
        "user_id",
        gender_code("gender").alias("gender"),
        age_bucket("age").alias("age_bucket"),
        F.coalesce(F.col("occupation"), F.lit(0)).cast("int").alias("occupation"),
        zip_prefix("zip_code").alias("zip_prefix"),
    )


def user_feature_vector(encoded: DataFrame) -> DataFrame:
    """user_id and 30 doubles: gender, age one-hot (7), occupation one-hot (21), zip/9."""
    occ = F.least(F.greatest(F.col("occupation"), F.lit(0)), F.lit(NUM_OCCUPATIONS - 1))
    features = F.concat(
        F.array(F.col("gender").cast("double")),
        one_hot(F.col("age_bucket"), len(AGE_CODES)),
        one_hot(occ, NUM_OCCUPATIONS),
        F.array(F.col("zip_prefix").cast("double") / 9.0),
    )
    return encoded.select("user_id", features.alias("features"))


def user_vectors(viewers: DataFrame, active_users: DataFrame) -> DataFrame:
    """Feature vectors of the viewers listed in ``active_users`` (a user_id column)."""
    kept = viewers.join(active_users.select("user_id"), "user_id", "left_semi")
    return user_feature_vector(encode_users(kept))


def item_vectors(catalog: DataFrame, active_items: DataFrame, vocab: list[str],
                 year_lo: int = 1919, year_hi: int = 2000) -> DataFrame:
    """item_id and [genre multi-hot, year_norm, popularity, avg_rating/5] of active movies.

    Popularity is ln(1+n)/ln(1+m) with m the largest count among the active
    movies; m is a one-row aggregate joined back, so no value leaves Spark.
    """
    active = catalog.join(active_items.select("item_id"), "item_id", "left_semi")
    m = active.agg(F.max("num_ratings").alias("_m"))
    with_m = active.crossJoin(F.broadcast(m))
    n = F.col("num_ratings").cast("double")
    pop = F.when(F.col("_m") > 0, F.log1p(n) / F.log1p(F.col("_m").cast("double"))).otherwise(F.lit(0.0))
    features = F.concat(
        F.transform(multi_hot("genres", vocab), lambda x: x.cast("double")),
        F.array(year_norm(F.col("year"), year_lo, year_hi), pop, F.col("avg_rating") / 5.0),
    )
    return with_m.select("item_id", features.alias("features"))


def genre_counts_by_user(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """user_id and a genre -> count map over ``rows`` whose movie is in ``catalog``.

    Rows are first counted per (user, movie), so each hot pair becomes one
    row before the catalog join and the explode.
    """
    per_pair = rows.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("_c"))
    exploded = (per_pair.join(catalog.select("item_id", "genres"), "item_id")
                .select("user_id", "_c", F.explode("genres").alias("genre")))
    per_genre = exploded.groupBy("user_id", "genre").agg(F.sum("_c").alias("_gc"))
    return per_genre.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("genre", F.col("_gc").cast("long")))).alias("genre_counts"))


def user_profiles(train: DataFrame, catalog: DataFrame) -> DataFrame:
    """Offline profile per user with train rows: count, mean rating and genre counts.

    num_ratings counts every row (null ratings included); avg_rating is the
    mean of non-null ratings, 0.0 without any; genre_counts adds 1 per
    genre entry of each row's catalog movie, unknown movies adding none.
    """
    summary = train.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("num_ratings"),
        F.coalesce(F.avg("rating"), F.lit(0.0)).alias("avg_rating"),
    )
    genres = genre_counts_by_user(train, catalog)
    empty = F.create_map().cast("map<string,bigint>")
    return (summary.join(genres, "user_id", "left")
            .select("user_id", F.col("num_ratings").cast("long"), "avg_rating",
                    F.coalesce("genre_counts", empty).alias("genre_counts")))


def preference_vector(genre_counts, vocab: list[str]):
    """count[g] / max(sum of all counts, 1) for each vocabulary genre g, in order."""
    total = F.aggregate(F.map_values(genre_counts), F.lit(0).cast("long"), lambda acc, x: acc + x)
    denom = F.greatest(total, F.lit(1)).cast("double")
    return F.array(*[F.coalesce(F.try_element_at(genre_counts, F.lit(g)), F.lit(0)).cast("double") / denom
                     for g in vocab])


def genre_preferences(profiles: DataFrame, vocab: list[str]) -> DataFrame:
    """user_id and prefs: the share of each vocabulary genre in the user's genre counts."""
    return profiles.select("user_id", preference_vector(F.col("genre_counts"), vocab).alias("prefs"))


__all__ = [
    "encode_users",
    "genre_counts_by_user",
    "genre_preferences",
    "item_vectors",
    "preference_vector",
    "user_feature_vector",
    "user_profiles",
    "user_vectors",
]
