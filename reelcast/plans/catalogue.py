"""Export and load the full catalogue of films and ratings as four CSV files of any size."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.jobs import job
from reelcast.operators.bucketed import BucketedRecords
from reelcast.operators.joins import count_row_versions
from reelcast.operators.table import union_splits
from reelcast.plans.films import RATING_KEY, RATING_MEASURES, SPLITS, Ratings
from reelcast.runtime import checkpoint, run_concurrently, map_concurrently
from reelcast.sources.csv_export import write_csv_file
from reelcast.sources.csv_files import validate_records, read_deliveries
from reelcast.sources.tables import LABELLED_FILM_FIELDS, TABLE_SCHEMAS, read_table
from reelcast.sources.workspace import Workspace

CATALOGUE_TABLES = ("films_train", "films_test", "ratings_train", "ratings_test")


@job
def load_catalogue_csv(
    spark: SparkSession, data_dir: str, out: str | None = None, *, export: bool = True
) -> DataFrame:
    """Load films and ratings from four CSV files into one table, with each film's position in its source file.

    The tables are first exported to `csv` to ensure the files are loadable. With `export=false`, the files
    are read directly from the input directory. Writes `films` partitioned by split, `conflicting_ratings`,
    and malformed records to `quarantine`. `record_no` is zero-based and counts malformed records too.
    """
    workspace = Workspace(spark, out)
    return load_catalogue(
        workspace, export_catalogue(workspace, data_dir) if export else data_dir
    )


def export_catalogue(workspace: Workspace, data_dir: str) -> str:
    """Write one `NAME.csv` file per table, with films sorted by id, and return the output directory."""

    def export_table(name: str) -> None:
        df = read_table(workspace.spark, data_dir, name)
        write_csv_file(
            df.orderBy("id") if "id" in df.columns else df, f"{staging.root}/{name}.csv"
        )

    with workspace.bundle("csv") as staging:
        map_concurrently(workspace.spark, export_table, CATALOGUE_TABLES)
    return workspace.location("csv")


def load_catalogue(workspace: Workspace, csv_dir: str) -> DataFrame:
    """Validate the four files in `csv_dir`, join ratings to films, and write the result.

    Only the film keys go through the ratings join; text columns are parsed and written once, and never shuffled.
    """
    spark = workspace.spark

    def read_and_validate(name: str) -> DataFrame:
        fields = TABLE_SCHEMAS[name]
        records_df = validate_records(
            read_deliveries(spark, f"{csv_dir}/{name}.csv"), fields, required=["id"]
        )
        rejected_text = F.when(F.isnotnull("reason"), F.col("record")).alias("record")
        return records_df.select(
            "file_name",
            F.expr("record_no - 1 as record_no"),
            *fields,
            "reason",
            rejected_text,
        )

    def stage_films(split: str) -> BucketedRecords:
        n_bytes = (
            spark.read.load(f"{csv_dir}/films_{split}.csv", "binaryFile")
            .agg(F.sum("length"))
            .first()[0]
        )
        return BucketedRecords.write(
            read_and_validate(f"films_{split}"), n_bytes or 0, f"{staging.root}/{split}"
        )

    def union_train_test(dfs: Iterable[DataFrame]) -> DataFrame:
        return union_splits(**dict(zip(SPLITS, dfs, strict=True)))

    def join_ratings(split: str, records: BucketedRecords) -> DataFrame:
        valid_df = records.rows.where("reason is null").withColumn(
            "split", F.lit(split)
        )
        return records.extended(
            ratings.join_to(valid_df), ["matched", *RATING_MEASURES]
        )

    def write_films() -> DataFrame:
        columns = [
            "split",
            "record_no",
            *LABELLED_FILM_FIELDS,
            "matched",
            *RATING_MEASURES,
        ]
        films_df = union_train_test(map(join_ratings, SPLITS, staged_films)).select(
            columns
        )
        return workspace.write_by(
            "films", films_df, "split", SPLITS, compression="zstd"
        )

    def write_quarantine() -> None:
        columns = ["file_name", "record_no", "reason", "record"]
        records_df = (
            union_train_test(records.rows for records in staged_films)
            .select(columns)
            .union(ratings_df.select(columns))
        )
        workspace.write("quarantine", records_df.where("reason is not null"))
        ratings.quarantine(workspace)

    with Workspace.temporary(spark) as staging:
        staged_films, ratings_df = run_concurrently(
            spark,
            lambda: map_concurrently(spark, stage_films, SPLITS),
            lambda: checkpoint(
                union_train_test(
                    map_concurrently(
                        spark,
                        read_and_validate,
                        [f"ratings_{split}" for split in SPLITS],
                    )
                )
            ),
        )
        ratings = Ratings(
            count_row_versions(
                ratings_df.where("reason is null"), RATING_KEY, RATING_MEASURES
            )
        )
        return run_concurrently(spark, write_films, write_quarantine)[0]
