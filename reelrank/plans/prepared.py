"""The prepared dataset: one place that turns the service tables into split,
indexed ratings with catalog statistics, ids and side vectors.

Each stage is declared once and built lazily.  Tables that several later
steps read (the split ratings, the id maps, the catalog) are written once as
Parquet under the session's shared checkpoint folder and read back, which
cuts the lineage: a lost executor re-reads those files instead of replaying
the cold filter, the split and the id numbering.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import dataset as ds
from reelrank.operators import features as ft
from reelrank.operators.catalog import item_catalog, parse_movies
from reelrank.session import materialize, small_shares
from reelrank.sources.tables import ServiceTables


class PreparedDataset:
    """Lazily built stages of dataset preparation over one folder of service tables.

    ``min_interactions``, ``train`` and ``val`` are the cold-user threshold
    and split fractions.  With ``persist`` the reused stages are written to
    the checkpoint folder once; without it they stay plain lazy plans.
    ``tie_breaks`` names integer columns of the ratings that order otherwise
    equal ones; they stay in ``ratings``.
    """

    def __init__(self, spark: SparkSession, root: str, min_interactions: int = 5,
                 train: float = 0.8, val: float = 0.1, persist: bool = True, tie_breaks: Sequence[str] = ()):
        self.spark = spark
        self.tables = ServiceTables(spark, root)
        self.min_interactions = min_interactions
        self.train_share = train
        self.val_share = val
        self.persist = persist
        self.tie_breaks = tie_breaks
        self.version = ""

    _shared: dict = {}

    @classmethod
    def shared(cls, spark: SparkSession, root: str, min_interactions: int = 5,
               train: float = 0.8, val: float = 0.1) -> "PreparedDataset":
        """One persisted preparation per session, folder and parameters, made anew when a table has changed.

        Until then every job of the application reads the same split, ids and
        catalog, written once to the checkpoint folder.
        """
        key = (id(spark), spark.sparkContext.applicationId, root.rstrip("/"), min_interactions, train, val)
        found = cls._shared.get(key)
        version = ServiceTables(spark, root).version()
        if found is None or found.version != version:
            found = cls(spark, root, min_interactions, train, val, persist=True)
            found.version = version
            cls._shared[key] = found
        return found

    def _keep(self, df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
        if not self.persist:
            return df
        with small_shares(self.spark, self._num_ratings):
            return materialize(df, name, partition_by)

    @cached_property
    def _num_ratings(self) -> int:
        return self.tables.ratings.count()

    # --- raw and catalog -------------------------------------------------
    @property
    def vocab(self) -> list[str]:
        return self.tables.genre_vocab

    @cached_property
    def movies(self) -> DataFrame:
        return parse_movies(self.tables.movies)

    @cached_property
    def catalog(self) -> DataFrame:
        """item_catalog over all ratings (no split, no cold filter)."""
        return self._keep(item_catalog(self.movies, self.tables.ratings), "catalog")

    # --- filter, split and ids -------------------------------------------
    @cached_property
    def kept(self) -> DataFrame:
        return ds.filter_cold_users(self.tables.table("ratings", self.tie_breaks), self.min_interactions, self.tie_breaks)

    @cached_property
    def split(self) -> DataFrame:
        """Kept ratings with seq and split (see temporal_split)."""
        return ds.temporal_split(self.kept, self.train_share, self.val_share, self.tie_breaks)

    @cached_property
    def active(self) -> DataFrame:
        return ds.active_entities(self.kept, self.tables.viewers, self.tables.movies)

    @cached_property
    def ids(self) -> DataFrame:
        return self._keep(ds.dense_ids(self.active), "ids")

    @cached_property
    def ratings(self) -> DataFrame:
        """Split ratings with seq, user_idx and item_idx, partitioned by split when written."""
        indexed = (self.split
                   .join(ds.id_map(self.ids, "user", "user_id", "user_idx"), "user_id", "left")
                   .join(ds.id_map(self.ids, "item", "item_id", "item_idx"), "item_id", "left")
                   .select(*ds.RATING_COLUMNS, *self.tie_breaks, "seq", "split", "user_idx", "item_idx"))
        return self._keep(indexed, "ratings", "split")

    @property
    def prepared(self) -> DataFrame:
        """The published dataset columns."""
        return self.ratings.select(*ds.RATING_COLUMNS, "split", "user_idx", "item_idx")

    def rows(self, split: str) -> DataFrame:
        return self.ratings.filter(F.col("split") == split)

    @property
    def user_ids(self) -> DataFrame:
        return ds.id_map(self.ids, "user", "user_id", "user_idx")

    @property
    def item_ids(self) -> DataFrame:
        return ds.id_map(self.ids, "item", "item_id", "item_idx")

    # --- catalog of active movies and vectors -----------------------------
    @property
    def active_catalog(self) -> DataFrame:
        return self.catalog.join(self.item_ids.select("item_id"), "item_id", "left_semi")

    @cached_property
    def item_vectors(self) -> DataFrame:
        return ft.item_vectors(self.catalog, self.item_ids, self.vocab)

    @cached_property
    def user_vectors(self) -> DataFrame:
        return ft.user_vectors(self.tables.viewers, self.user_ids)

    @property
    def item_dim(self) -> int:
        return len(self.vocab) + 3

    @property
    def user_dim(self) -> int:
        return 30

    # --- derived sets ---------------------------------------------------------
    def seen(self, splits=("train", "val")) -> DataFrame:
        return ds.seen_items(self.ratings, splits)

    def truth(self, split: str = "test", min_rating: float = 4.0) -> DataFrame:
        return ds.ground_truth(self.ratings, split, min_rating)

    @cached_property
    def profiles(self) -> DataFrame:
        """Offline user profiles over train rows (see user_profiles)."""
        return ft.user_profiles(self.rows("train"), self.active_catalog)

    def stats(self) -> DataFrame:
        return ds.dataset_stats(self.prepared, self.ids, self.item_dim, self.user_dim)

    # --- publishing -------------------------------------------------------------
    def save(self, out_dir: str) -> None:
        """Write the whole dataset: ratings by split, id maps, users, catalog, vectors, stats."""
        out = out_dir.rstrip("/")
        self.prepared.write.mode("overwrite").partitionBy("split").parquet(f"{out}/ratings")
        self.user_ids.write.mode("overwrite").parquet(f"{out}/user_ids")
        self.item_ids.write.mode("overwrite").parquet(f"{out}/item_ids")
        (ft.encode_users(self.tables.viewers.join(self.user_ids, "user_id", "left_semi"))
         .write.mode("overwrite").parquet(f"{out}/users"))
        self.active_catalog.write.mode("overwrite").parquet(f"{out}/catalog")
        self.item_vectors.write.mode("overwrite").parquet(f"{out}/item_vectors")
        self.user_vectors.write.mode("overwrite").parquet(f"{out}/user_vectors")
        self.stats().write.mode("overwrite").json(f"{out}/stats")


def load_prepared(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """Read a dataset written by ``PreparedDataset.save`` back as named tables."""
    out = out_dir.rstrip("/")
    names = ["ratings", "user_ids", "item_ids", "users", "catalog", "item_vectors", "user_vectors"]
    tables = {n: spark.read.parquet(f"{out}/{n}") for n in names}
    tables["stats"] = spark.read.schema(
        "num_users long, num_items long, num_train long, num_val long, num_test long, "
        "total_interactions long, item_feature_dim int, user_feature_dim int").json(f"{out}/stats")
    return tables


__all__ = ["PreparedDataset", "load_prepared", "materialize"]
