"""Film feature recipes and the jobs that build and save their feature tables."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Collection, Mapping
from dataclasses import asdict, replace
from typing import Any

from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.functions.numeric import collection_literal
from reelcast.jobs import job
from reelcast.operators.feature_table import FeatureTable
from reelcast.operators.profiling import NullCounter, skew_profile
from reelcast.operators.recipe import (
    FeatureRecipe,
    FittedRecipe,
    ListFeatures,
    Recipe,
    unchanged,
    build_unscaled_features,
    find_invalid_rows,
)
from reelcast.operators.table import (
    union_splits,
    feature_columns,
    filter_split,
    rename_positional,
)
from reelcast.plans.films import (
    KEYS,
    LIST_COUNTS,
    LIST_NAMES,
    LISTS,
    MEASURES,
    PRESENCE_COLUMNS,
    RATING_MEASURES,
    SPLITS,
    TEXT_COLUMNS,
    TOP_ITEMS,
    Ratings,
    read_films,
    read_ratings,
    with_label,
)
from reelcast.runtime import run_concurrently, create_local_dataframe, map_concurrently
from reelcast.sources.tables import to_ddl, fingerprint_table_files
from reelcast.sources.workspace import Workspace

SHORT_LISTS = ("genres", "production_countries", "spoken_languages")

# Log transform to apply to each skewed feature.
HEAVY_LOG_TRANSFORMS = {
    **dict.fromkeys(("budget", "popularity", "popularity2", "total_votes"), "ln1p"),
    **dict.fromkeys(("genres_num", "keywords_num", "cast_num", "crew_num"), "ln1p"),
    **dict.fromkeys(
        ("len_title", "len_original_title", "len_tagline", "words_tagline"), "ln1p"
    ),
    **dict.fromkeys(
        (
            "countries_num",
            "languages_num",
            "companies_num",
            "words_title",
            "words_original_title",
        ),
        "ln",
    ),
}


def _list_features_with_all_items(columns: Collection[str]) -> list[ListFeatures]:
    return [ListFeatures(**vars(spec)) for spec in LISTS if spec.column in columns]


def _list_features_with_counts(top: Mapping[str, int]) -> list[ListFeatures]:
    return [
        ListFeatures(
            **vars(spec), top=top.get(spec.column), count_as=LIST_COUNTS[spec.column]
        )
        for spec in LISTS
    ]


BASIC = Recipe(
    keys=KEYS,
    label="revenue",
    measures=MEASURES,
    categories=["original_language"],
    nullable_categories=["status"],
    flags=[*PRESENCE_COLUMNS, *TEXT_COLUMNS],
    lists=_list_features_with_all_items(SHORT_LISTS),
    date="release_date",
    date_features="calendar",
    calendar_prefix="release",
)
ALL_ITEMS = replace(
    BASIC,
    lists=_list_features_with_all_items(LIST_NAMES),
    date_features="mixed_calendar",
)
COUNTS = replace(
    BASIC,
    flags=PRESENCE_COLUMNS,
    lists=_list_features_with_counts(
        {name: 0 for name in LIST_NAMES if name not in SHORT_LISTS}
    ),
    texts=TEXT_COLUMNS,
    printed_words=True,
    date_features="parts",
    logs=HEAVY_LOG_TRANSFORMS,
)
LOG_HEAVY = replace(
    COUNTS,
    measures=[*MEASURES, *RATING_MEASURES],
    nullable_categories=[],
    flags=[*PRESENCE_COLUMNS, "status"],
    lists=_list_features_with_counts(TOP_ITEMS),
)
LOG_LIGHT = replace(
    LOG_HEAVY,
    printed_words=False,
    logs=dict.fromkeys(("budget", "popularity", "popularity2"), "ln1p"),
)

RECIPES = {
    "basic": BASIC,
    "all_items": ALL_ITEMS,
    "counts": COUNTS,
    "log_light": LOG_LIGHT,
    "log_heavy": LOG_HEAVY,
}


def load_or_build_features(
    spark: SparkSession, data_dir: str, name: str, workspace: Workspace
) -> FeatureTable:
    """Load the feature table saved in `workspace` by a feature job or earlier run, or build it if missing.

    Raises ValueError if the saved table was built from different input files or a different recipe.
    """
    store = workspace.child(f"features_{name}")
    if not FeatureTable.is_saved(store) or not store.load("origin"):
        return build_features(spark, data_dir, name, workspace)
    if store.load("origin") != _origin(spark, data_dir, name):
        raise ValueError(
            f"{store.root} was built from other input; give a new `out`, or run features_{name} again"
        )
    return FeatureTable.load(store)


def build_features(
    spark: SparkSession,
    data_dir: str,
    name: str,
    workspace: Workspace,
    films: DataFrame | None = None,
) -> FeatureTable:
    """Build and save a feature table. Passing `films` overrides the input, and no job will reuse the result."""
    store = workspace.child(f"features_{name}")
    recipe = RECIPES[name]
    input_df = read_films(spark, data_dir) if films is None else films
    table, origin = run_concurrently(
        spark,
        lambda: _fit(
            recipe, input_df, _read_ratings_if_needed(recipe, spark, data_dir), store
        ).save(store),
        lambda: (
            _origin(spark, data_dir, name)
            if films is None
            else {"films": "not those of the input"}
        ),
    )
    store.save("origin", origin)
    return table


def build_resume_params(
    workspace: Workspace, name: str, **params: Any
) -> dict[str, Any]:
    """Return `params` plus the feature table's fingerprints, all of which must match to resume a search or stage."""
    return params | {"features": workspace.child(f"features_{name}").load("origin")}


@job
def features_basic(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build the basic feature table: numeric columns, presence flags, short lists and calendar indicators."""
    return _build_and_audit(spark, data_dir, "basic", out)


@job
def features_all_items(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build the widest feature table, adding an indicator for every company, keyword and person."""
    return _build_and_audit(spark, data_dir, "all_items", out)


@job
def features_counts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build the feature table with list counts, date parts and text lengths, log-transforming skewed features."""
    return _build_and_audit(spark, data_dir, "counts", out)


@job
def features_log_light(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build the feature table with ratings and top-item indicators, log-transforming only budget and popularity."""
    return _build_and_audit(spark, data_dir, "log_light", out)


@job
def features_log_heavy(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build the main feature table with ratings and top-item indicators, log-transforming all skewed features."""
    return _build_and_audit(spark, data_dir, "log_heavy", out)


@job
def features_fit_train_apply_test(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Fit the main recipe on the training split only, then save it, reload it and encode the test split.

    No data from a test film leaks into the recipe or into another film's features.
    """
    workspace = Workspace(spark, out)

    def fit_and_save() -> None:
        films = read_films(spark, data_dir, ["train"])
        ratings = read_ratings(spark, data_dir, ["train"])
        FeatureRecipe(LOG_HEAVY).fit_encode(films, ratings.join_to)[0].save_to(
            workspace.child("recipe")
        )

    _, test_ratings = run_concurrently(
        spark, fit_and_save, lambda: read_ratings(spark, data_dir, ["test"])
    )
    recipe = FittedRecipe.load_from(workspace.child("recipe"))
    encoded = recipe.encode(read_films(spark, data_dir, ["test"]), test_ratings.join_to)
    return encoded.save(workspace.child("features_test")).entries("id")


@job
def model_matrix_export(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export the main feature table for external ML tools, with a feature array and a log label per film.

    Some tools can't handle names derived from the data, so features are sorted by name and numbered
    from 1. Writes that mapping as `feature_numbers`, and `matrix` partitioned by split.
    """
    workspace = Workspace(spark, out)
    matrix = load_or_build_features(spark, data_dir, "log_heavy", workspace).matrix()
    order = sorted(range(len(matrix.names)), key=matrix.names.__getitem__)
    reordered = VectorSlicer(
        inputCol="features", outputCol="sorted", indices=order or [0]
    ).transform(matrix.rows)
    values = F.slice(vector_to_array(F.col("sorted")), 1, len(order))
    export_df = with_label(reordered).select(*KEYS, "label", values.alias("features"))
    feature_index = create_local_dataframe(
        spark, enumerate(sorted(matrix.names), 1), "feature_no int, feature string"
    )
    saved, _ = run_concurrently(
        spark,
        lambda: workspace.write_by("matrix", export_df, "split", SPLITS),
        lambda: workspace.write("feature_numbers", feature_index),
    )
    return saved


@job
def feature_csv_export(
    spark: SparkSession, data_dir: str, out: str | None = None, *, recipe: str = "basic"
) -> DataFrame:
    """Export a feature table as CSV with one column per feature, for tools that only read CSV.

    Writes `train_csv` and `test_csv`, with feature columns named 1 to n, and the `column_names` mapping.
    Reads the files back and returns their rows with the features in an array column.
    """
    workspace = Workspace(spark, out)
    matrix = load_or_build_features(spark, data_dir, recipe, workspace).matrix()
    wide_df, names = rename_positional(matrix.as_columns(*KEYS), matrix.names)
    workspace.save("column_names", names)

    def write_and_reload(split: str) -> DataFrame:
        path = workspace.write_csv(
            f"{split}_csv", filter_split(wide_df, split).drop("split")
        )
        reloaded = spark.read.csv(
            path, to_ddl({"id": "bigint"} | dict.fromkeys(names, "double")), header=True
        )
        return reloaded.select("id", F.array(*names).alias("features"))

    return union_splits(
        **dict(
            zip(SPLITS, map_concurrently(spark, write_and_reload, SPLITS), strict=True)
        )
    )


@job
def feature_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's skewness before and after log transforms, to validate the main recipe.

    Unlike `skew_profile`, this covers ratings, list counts and date parts, after imputation.
    `in_recipe` marks the transform that the main recipe applies.
    """
    films = read_films(spark, data_dir)
    ratings = read_ratings(spark, data_dir)
    features = build_unscaled_features(
        films, replace(LOG_HEAVY, logs={}), ratings.join_to
    )
    profile = skew_profile(
        features.unpivot([], None, "column_name", "value"), ["identity", "ln", "ln1p"]
    )
    recipe_transform = F.coalesce(
        collection_literal(HEAVY_LOG_TRANSFORMS, "map<string,string>")[
            F.col("column_name")
        ],
        F.lit("identity"),
    )
    return profile.withColumn(
        "in_recipe", F.col("transform") == recipe_transform
    ).withColumnRenamed("column_name", "feature")


def _uses_ratings(recipe: Recipe) -> bool:
    return not set(RATING_MEASURES).isdisjoint(recipe.measures)


def _read_ratings_if_needed(
    recipe: Recipe, spark: SparkSession, data_dir: str
) -> Ratings | None:
    return read_ratings(spark, data_dir) if _uses_ratings(recipe) else None


def _origin(spark: SparkSession, data_dir: str, name: str) -> dict[str, str]:
    """Return fingerprints of a recipe and its input files."""
    datasets = ["films", "ratings"] if _uses_ratings(RECIPES[name]) else ["films"]
    return {
        "recipe": hashlib.sha256(
            json.dumps(asdict(RECIPES[name]), sort_keys=True).encode()
        ).hexdigest()[:16],
        "files": fingerprint_table_files(
            spark,
            data_dir,
            [f"{dataset}_{split}" for dataset in datasets for split in SPLITS],
        ),
    }


def _fit(
    recipe: Recipe,
    films: DataFrame,
    ratings: Ratings | None,
    store: Workspace,
    null_counter: NullCounter | None = None,
) -> FeatureTable:
    """Fit the recipe on the combined train and test films, save `unscaled` and `recipe`, and encode the films."""
    # Mark the output as incomplete until the caller has saved everything and set `origin`.
    store.save("origin", None)
    fitted, table = FeatureRecipe(recipe).fit_encode(
        films,
        ratings.join_to if ratings else unchanged,
        lambda unscaled: store.write("unscaled", unscaled),
        null_counter,
    )
    fitted.save_to(store.child("recipe"))
    return table


def _build_and_audit(
    spark: SparkSession, data_dir: str, name: str, out: str | None
) -> DataFrame:
    """Build and save a feature table, plus pre-imputation null counts, conflicting ratings and `unusable_films`."""
    store = Workspace(spark, out).child(f"features_{name}")
    recipe = RECIPES[name]
    films = read_films(spark, data_dir)
    ratings = _read_ratings_if_needed(recipe, spark, data_dir)
    null_counter = NullCounter(
        [
            *feature_columns(films, KEYS, "revenue"),
            *(RATING_MEASURES if ratings else ()),
        ]
    )

    def audit() -> None:
        store.report("null_counts", null_counter.counts())
        store.write("unusable_films", find_invalid_rows(store.read("unscaled"), recipe))

    table, origin, _ = run_concurrently(
        spark,
        lambda: _fit(recipe, films, ratings, store, null_counter),
        lambda: _origin(spark, data_dir, name),
        lambda: ratings and ratings.quarantine(store),
    )
    saved, _ = run_concurrently(spark, lambda: table.save(store), audit)
    store.save("origin", origin)
    return saved.entries(*KEYS)
