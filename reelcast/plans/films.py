"""Shared helpers for the film jobs: column groups, readers, ratings, labels and prediction output."""

from __future__ import annotations

import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.functions.metrics import mse, r2, rmse, rmsle
from reelcast.functions.numeric import INVERSE_TRANSFORMS, TRANSFORMS
from reelcast.functions.records import RecordListSpec
from reelcast.operators.bucketed import BucketedTable
from reelcast.operators.joins import (
    SideTable,
    get_unambiguous_rows,
    get_conflicting_rows,
    count_row_versions,
)
from reelcast.operators.table import union_splits, filter_split
from reelcast.runtime import checkpoint, run_concurrently
from reelcast.sources.tables import read_table
from reelcast.sources.workspace import Workspace

KEYS = ("split", "id")
SPLITS = ("train", "test")
MEASURES = ("budget", "popularity", "runtime")
RATING_KEY = ("split", "imdb_id")
RATING_MEASURES = ("popularity2", "rating", "total_votes")
PRESENCE_COLUMNS = ("belongs_to_collection", "homepage", "imdb_id", "poster_path")
TEXT_COLUMNS = ("title", "original_title", "tagline", "overview")
FIXABLE_FIELDS = (
    "spoken_languages",
    "genres",
    "release_date",
    "original_language",
    "status",
)
HIT_REVENUE = 100_000_000

_ID_NAME_FIELDS = {"id": "bigint", "name": "string"}
_PERSON_FIELDS = {"gender": "int", **_ID_NAME_FIELDS}
GENRES = RecordListSpec("genres", "name", _ID_NAME_FIELDS)
LISTS = (
    GENRES,
    RecordListSpec(
        "production_countries", "iso_3166_1", {"iso_3166_1": "string", "name": "string"}
    ),
    RecordListSpec(
        "spoken_languages", "iso_639_1", {"iso_639_1": "string", "name": "string"}
    ),
    RecordListSpec("production_companies", "name", {"name": "string", "id": "bigint"}),
    RecordListSpec("keywords", "name", _ID_NAME_FIELDS),
    RecordListSpec(
        "cast_list",
        "name",
        {
            "character": "string",
            **_PERSON_FIELDS,
            "order": "int",
            "profile_path": "string",
        },
    ),
    RecordListSpec(
        "crew_list",
        "name",
        {"unit": "string", "job": "string", **_PERSON_FIELDS, "profile_path": "string"},
    ),
)
LIST_NAMES = tuple(spec.column for spec in LISTS)

# Name of the record-count feature for each list column.
LIST_COUNTS = {
    "genres": "genres_num",
    "production_countries": "countries_num",
    "spoken_languages": "languages_num",
    "production_companies": "companies_num",
    "keywords": "keywords_num",
    "cast_list": "cast_num",
    "crew_list": "crew_num",
}

# Number of most frequent items to encode as indicators for each high-cardinality list column.
TOP_ITEMS = {
    "production_countries": 20,
    "spoken_languages": 20,
    "production_companies": 35,
    "keywords": 35,
    "cast_list": 40,
    "crew_list": 40,
}
LONG_LISTS = tuple(spec for spec in LISTS if spec.column in TOP_ITEMS)


def read_films(
    spark: SparkSession, data_dir: str, splits: Sequence[str] = SPLITS
) -> DataFrame:
    """Read and union the film tables, adding a `split` column."""
    return union_splits(
        **{split: read_table(spark, data_dir, f"films_{split}") for split in splits}
    )


def read_rating_versions(
    spark: SparkSession, data_dir: str, splits: Sequence[str] = SPLITS
) -> DataFrame:
    """Read the distinct rows of the ratings tables, adding a `split` column."""
    ratings = union_splits(
        **{split: read_table(spark, data_dir, f"ratings_{split}") for split in splits}
    )
    return count_row_versions(ratings, RATING_KEY, RATING_MEASURES)


class Ratings:
    """Lookup table of external ratings. Keys with conflicting rows are excluded from joins.

    A small table is broadcast. A large one is bucketed on first use so that joins don't shuffle it.
    """

    def __init__(self, versions: DataFrame):
        """Initialise from the `count_row_versions` output for ratings with a `split` column."""
        self._versions = versions
        self._side: SideTable | BucketedTable | None = None
        self._first_use = threading.Lock()

    def trusted(self) -> DataFrame:
        """Return one row per unambiguous join key, checkpointed to avoid recomputation."""
        return checkpoint(
            get_unambiguous_rows(
                self._versions, RATING_KEY, RATING_MEASURES
            ).withColumn("matched", F.lit(True))
        )

    def join_to(self, films: DataFrame) -> DataFrame:
        """Add the three rating columns and `matched` without dropping or duplicating films."""
        with self._first_use:
            if self._side is None:
                lookup = SideTable(self.trusted(), RATING_KEY)
                workspace = Workspace(self._versions.sparkSession)
                self._side = (
                    lookup
                    if lookup.is_small
                    else BucketedTable.write(
                        lookup.table, lookup.on, workspace, "ratings"
                    )
                )
        return with_ratings(films, self._side)

    def quarantine(self, workspace: Workspace) -> None:
        """Write conflicting rows to `conflicting_ratings` for manual review."""
        workspace.write(
            "conflicting_ratings",
            get_conflicting_rows(self._versions, RATING_KEY, RATING_MEASURES),
        )


def read_ratings(
    spark: SparkSession, data_dir: str, splits: Sequence[str] = SPLITS
) -> Ratings:
    """Read the ratings from the input directory."""
    return Ratings(read_rating_versions(spark, data_dir, splits))


def with_ratings(films: DataFrame, ratings: SideTable | BucketedTable) -> DataFrame:
    """Join films to the `Ratings.trusted` rows, given as a `SideTable` or a `BucketedTable`."""
    return ratings.join_to(films, spread_by=["id"]).fillna(False, ["matched"])


def with_label(films: DataFrame, scale: str = "ln1p") -> DataFrame:
    """Add `label`: revenue on the given scale, or null where revenue is missing or negative."""
    return films.withColumn(
        "label",
        F.when(F.col("revenue") >= 0, TRANSFORMS[scale]("revenue").cast("double")),
    )


def filter_labelled(films: DataFrame, scale: str = "ln1p") -> DataFrame:
    """Keep films whose revenue is valid for the given scale, and add `label`."""
    return with_label(
        films.where("revenue > 0" if scale == "ln" else "revenue >= 0"), scale
    )


def compute_error_metrics(scored: DataFrame, scale: str) -> dict[str, float | None]:
    """Compute error metrics for `prediction` against `label`, on both the label and raw revenue scales."""
    actual = INVERSE_TRANSFORMS[scale]("label")
    predicted = INVERSE_TRANSFORMS[scale]("prediction")
    metrics = scored.agg(
        mse("label", "prediction").alias("mse"),
        rmse("label", "prediction").alias("rmse"),
        r2("label", "prediction").alias("r2"),
        mse(actual, predicted).alias("revenue_mse"),
        rmse(actual, predicted).alias("revenue_rmse"),
        rmsle(actual, predicted).alias("revenue_rmsle"),
    )
    return metrics.first().asDict()


def write_predictions(
    workspace: Workspace, predictions: DataFrame, column: str = "revenue"
) -> None:
    """Write predictions as CSV with the header `id,revenue`."""
    workspace.write_csv(
        "predictions", predictions.select("id", F.col(column).alias("revenue"))
    )


def publish_scores(
    workspace: Workspace, scored: DataFrame, scale: str = "ln1p"
) -> DataFrame:
    """Save all scores, report training metrics and write the test predictions.

    Returns the saved scores, where `revenue` is `prediction` transformed back to the original scale.
    """
    saved = workspace.write(
        "scores",
        scored.drop("features").withColumn(
            "revenue", INVERSE_TRANSFORMS[scale]("prediction")
        ),
    )
    run_concurrently(
        workspace.spark,
        lambda: workspace.report("training", compute_error_metrics(saved, scale)),
        lambda: write_predictions(workspace, filter_split(saved, "test")),
    )
    return saved
