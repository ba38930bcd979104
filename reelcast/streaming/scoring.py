"""Streaming jobs that encode and score films using a recipe or model saved before the stream starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcast.jobs import job
from reelcast.learning.packaged import Ensemble
from reelcast.operators.compact import CompactEncoder
from reelcast.operators.recipe import FeatureRecipe, FittedRecipe
from reelcast.operators.table import union_splits
from reelcast.plans.features import COUNTS
from reelcast.plans.films import (
    MEASURES,
    RATING_MEASURES,
    filter_labelled,
    read_films,
    read_ratings,
)
from reelcast.plans.ingest import (
    get_accepted_films,
    parse_film_records,
    get_rejected_records,
)
from reelcast.plans.linear import RevenueModel, fit_baseline_encoder
from reelcast.plans.serving import load_or_fit_ensembles
from reelcast.runtime import cached
from reelcast.sources.tables import read_stream, read_table
from reelcast.sources.workspace import Workspace
from reelcast.streaming.batches import FILES_PER_BATCH, process_available_batches


@job
def stream_score_films(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Predict revenue for streamed test films from their measures and ratings, and append to `predictions`."""
    workspace = Workspace(spark, out)
    ratings = read_ratings(spark, data_dir)
    if not workspace.has("model"):
        train_df = ratings.join_to(read_films(spark, data_dir, ["train"]))
        encoder = CompactEncoder.fit(
            train_df, filter_labelled(train_df), [*MEASURES, *RATING_MEASURES]
        )
        RevenueModel.fit(train_df, encoder).save(workspace)
    model = RevenueModel.load(workspace)

    def score_batch(films: DataFrame, batch_id: int) -> None:
        workspace.append(
            "predictions",
            batch_id,
            model.predict(ratings.join_to(union_splits(test=films)), "id"),
        )

    film_stream = read_stream(spark, data_dir, "films_test", files_per_batch)
    process_available_batches(
        film_stream.select("id", "imdb_id", *MEASURES), workspace, score_batch
    )
    return workspace.read_batches("predictions", "id bigint, revenue double").drop(
        "batch"
    )


@job
def stream_score_csv_deliveries(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Validate streamed CSV files, appending scored records to `predictions` and rejected ones to `quarantine`."""
    workspace = Workspace(spark, out)
    if not workspace.has("model"):
        train_df = read_table(spark, data_dir, "films_train")
        RevenueModel.fit(train_df, fit_baseline_encoder(train_df)).save(workspace)
    model = RevenueModel.load(workspace)

    def score_batch(files: DataFrame, batch_id: int) -> None:
        with cached(parse_film_records(files)) as records:
            workspace.append(
                "predictions",
                batch_id,
                model.predict(get_accepted_films(records), "file_id", "id"),
            )
            workspace.append("quarantine", batch_id, get_rejected_records(records))

    process_available_batches(
        read_stream(spark, data_dir, "film_files", files_per_batch),
        workspace,
        score_batch,
    )
    return workspace.read_batches(
        "predictions", "file_id bigint, id bigint, revenue double"
    ).drop("batch")


@job
def stream_score_with_ensemble(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    ensembles: str | None = None,
    method: str = "blend",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Predict revenue for streamed raw test films with a saved blend or stack, and append to `predictions`.

    `ensembles` is a directory written by `score_with_saved_ensemble`. If omitted, the ensembles are fitted first.
    """
    workspace = Workspace(spark, out)
    ratings = read_ratings(spark, data_dir, ["test"])
    model_store = (
        Workspace(spark, ensembles)
        if ensembles
        else load_or_fit_ensembles(workspace, data_dir)
    )
    ensemble = Ensemble.load(spark, model_store.location(method))

    def score_batch(films: DataFrame, batch_id: int) -> None:
        scored_df = ensemble.predict(union_splits(test=films), ratings.join_to)
        workspace.append(
            "predictions", batch_id, scored_df.selectExpr("id", "value as revenue")
        )

    process_available_batches(
        read_stream(spark, data_dir, "films_test", files_per_batch),
        workspace,
        score_batch,
    )
    return workspace.read_batches("predictions", "id bigint, revenue double").drop(
        "batch"
    )


@job
def stream_encode_films(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Encode streamed test films with a recipe fitted on the training films, and append them to `features`."""
    workspace = Workspace(spark, out)
    recipe_store = workspace.child("recipe")
    if not FittedRecipe.is_saved(recipe_store):
        FeatureRecipe(COUNTS).fit(read_films(spark, data_dir, ["train"])).save_to(
            recipe_store
        )
    recipe = FittedRecipe.load_from(recipe_store)

    def encode_batch(films: DataFrame, batch_id: int) -> None:
        workspace.append(
            "features", batch_id, recipe.encode(union_splits(test=films)).entries("id")
        )

    process_available_batches(
        read_stream(spark, data_dir, "films_test", files_per_batch),
        workspace,
        encode_batch,
    )
    return workspace.read_batches(
        "features", "id bigint, feature string, value double"
    ).drop("batch")
