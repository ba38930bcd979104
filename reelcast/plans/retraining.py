"""Retraining pipeline: ingest delivered files, apply manual corrections, refit and predict."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.jobs import job
from reelcast.learning.boosting import Booster
from reelcast.learning.validation import prepare_training_data
from reelcast.operators.joins import lookup
from reelcast.plans.features import build_features
from reelcast.plans.films import (
    KEYS,
    filter_labelled,
    publish_scores,
    read_films,
    with_label,
)
from reelcast.plans.ingest import (
    parse_film_records,
    get_rejected_records,
    store_corrected_films,
)
from reelcast.plans.searches import load_best_settings
from reelcast.runtime import checkpoint, run_concurrently
from reelcast.sources.tables import LABELLED_FILM_FIELDS, read_table
from reelcast.sources.workspace import Workspace


@job
def retrain_with_deliveries(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    learner: str = "boost_a",
    recipe: str = "log_heavy",
) -> DataFrame:
    """Upsert delivered films, apply manual corrections, rebuild the features, refit and predict.

    Writes the merged `films`, rejected rows under `quarantine`, the features with their recipe,
    the `model` and the prediction file. Every run is a full refresh; no previous output is reused.
    """
    workspace = Workspace(spark, out)
    records = checkpoint(parse_film_records(read_table(spark, data_dir, "film_files")))
    merged = merge_deliveries(read_films(spark, data_dir), records)
    films, best_params, _ = run_concurrently(
        spark,
        lambda: store_corrected_films(workspace, data_dir, merged, "quarantine/fixes"),
        lambda: load_best_settings(spark, data_dir, [learner]),
        lambda: workspace.write("quarantine/records", get_rejected_records(records)),
    )
    booster = Booster.from_settings(best_params[learner])
    workspace.report("settings", asdict(booster))
    features = (
        build_features(
            spark, data_dir, recipe, workspace, films.drop("file_id", "n_fixed")
        )
        .matrix()
        .rows
    )
    model = booster.fit(prepare_training_data(filter_labelled(features)))
    scored = model.transform(with_label(features))
    scores, _ = run_concurrently(
        spark,
        lambda: publish_scores(workspace, scored),
        lambda: workspace.save_model("model", model),
    )
    return films.select(*KEYS, "file_id", "n_fixed").join(
        scores.select(*KEYS, "label", "revenue"), list(KEYS)
    )


def merge_deliveries(films: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert the valid records from `parse_film_records` into `films`, keeping their `file_id`.

    A delivered record replaces the entire existing row with the same split and id. Deliveries are
    deduplicated by keeping the highest `file_id`, then the last record within that file.
    """
    film_struct = F.struct("split", *LABELLED_FILM_FIELDS, "file_id")
    latest = (
        records.where("reason is null")
        .groupBy(*KEYS)
        .agg(F.max_by(film_struct, F.struct("file_id", "record_no")))
    )
    updates = checkpoint(latest.toDF(*KEYS, "film").select("film.*"))
    unchanged = lookup(films, updates.select(*KEYS), KEYS, spread_by=["id"], how="anti")
    return updates.unionByName(unchanged, allowMissingColumns=True)
