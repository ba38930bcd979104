"""Ingestion jobs for film CSV files, external ratings and manual corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.functions.numeric import collection_literal
from reelcast.jobs import job
from reelcast.operators.bucketed import BucketedTable
from reelcast.operators.joins import audit_join_keys
from reelcast.operators.patching import patch_values, find_rejected_fixes, resolve_fixes
from reelcast.plans.films import (
    FIXABLE_FIELDS,
    KEYS,
    RATING_KEY,
    RATING_MEASURES,
    read_rating_versions,
    read_films,
    read_ratings,
    with_ratings,
)
from reelcast.runtime import cached, checkpoint, run_concurrently
from reelcast.sources.csv_files import (
    BAD_VALUE,
    BAD_WIDTH,
    validate_records,
    get_file_metadata,
    split_into_blocks,
)
from reelcast.sources.csv_types import fields_from_profile, profile_columns
from reelcast.sources.tables import (
    LABELLED_FILM_FIELDS,
    fingerprint_table_files,
    read_table,
)
from reelcast.sources.workspace import Workspace


def parse_film_records(files: DataFrame) -> DataFrame:
    """Parse and validate every record in the source files. Files with a revenue column form the 'train' split."""
    records = validate_records(
        split_into_blocks(files), LABELLED_FILM_FIELDS, required=["id"]
    )
    return records.withColumn(
        "split",
        F.when(F.array_contains("header", "revenue"), "train").otherwise("test"),
    ).select(
        "file_id",
        "file_name",
        "split",
        *LABELLED_FILM_FIELDS,
        "record_no",
        "reason",
        F.when(F.isnotnull("reason"), F.col("record")).alias("record"),
    )


def get_accepted_films(records: DataFrame) -> DataFrame:
    """Return the valid records from `parse_film_records` as film rows."""
    return records.where("reason is null").select(
        "file_id", "split", *LABELLED_FILM_FIELDS
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the invalid records from `parse_film_records` with their file, record number, reason and raw text."""
    return records.where("reason is not null").select(
        "file_id", "file_name", "record_no", "reason", "record"
    )


@job
def ingest_film_csv(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load source CSV files into typed train and test tables, quarantining invalid records.

    Files may be encoded in UTF-8 or a Windows code page. Writes `films` partitioned by split, and `quarantine`.
    """
    workspace = Workspace(spark, out)
    with cached(
        parse_film_records(read_table(spark, data_dir, "film_files"))
    ) as records:
        films = workspace.write("films", get_accepted_films(records), "split")
        workspace.write("quarantine", get_rejected_records(records))
    return films


@job
def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source file's accepted records and its rejected records by reason."""
    files = read_table(spark, data_dir, "film_files")
    outcomes = parse_film_records(files).groupBy("file_id", "reason", "id").count()
    counts = outcomes.groupBy("file_id").agg(
        F.sum("count").alias("n_records"),
        F.sum(F.when(F.isnull("reason"), F.col("count"))).alias("n_accepted"),
        F.sum(F.when(F.col("reason") == BAD_WIDTH, F.col("count"))).alias(
            "n_bad_width"
        ),
        F.sum(F.when(F.col("reason") == BAD_VALUE, F.col("count"))).alias(
            "n_bad_value"
        ),
        F.count_if(F.isnull("reason")).alias("n_ids"),
    )
    return (
        get_file_metadata(files)
        .join(counts, "file_id", "left")
        .fillna(0, counts.drop("file_id").columns)
    )


@job
def infer_delivery_types(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    stray_share: float = 0.05,
) -> DataFrame:
    """Infer the schema of the source CSV files from a full scan, and report it alongside the declared types.

    Each column gets the narrowest type that fits its non-missing values, allowing a fraction `stray_share`
    of mismatches. If `kind` and `declared_kind` differ, the column was changed or added upstream, or is always
    empty. Writes the profile as `census` and the schema as `fields`, for loading the files with `validate_records`.
    """
    workspace = Workspace(spark, out)
    declared_types = collection_literal(LABELLED_FILM_FIELDS, "map<string,string>")
    column_stats = profile_columns(
        split_into_blocks(read_table(spark, data_dir, "film_files")), stray_share
    )
    profile = workspace.write(
        "census",
        column_stats.withColumn("declared_kind", declared_types[F.col("name")]),
    )
    workspace.save("fields", fields_from_profile(profile))
    return profile


@job
def enrich_with_ratings(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Join each split's ratings to its films without dropping or duplicating films.

    Writes `films` (all columns, partitioned by split) and `conflicting_ratings`.
    """
    workspace = Workspace(spark, out)
    ratings = read_ratings(spark, data_dir)
    films, _ = run_concurrently(
        spark,
        lambda: workspace.write(
            "films", ratings.join_to(read_films(spark, data_dir)), "split"
        ),
        lambda: ratings.quarantine(workspace),
    )
    return films.select(*KEYS, "imdb_id", "revenue", "matched", *RATING_MEASURES)


@job
def enrich_with_stored_ratings(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Join films to a bucketed ratings table, for use when ratings change less often than films.

    The first run writes `ratings`. Later runs with the same `out` skip reading and shuffling the raw
    ratings unless they have changed. Writes `films` (all columns, partitioned by split).
    """
    workspace = Workspace(spark, out)

    def write_ratings() -> None:
        ratings = read_ratings(spark, data_dir)
        BucketedTable.write(ratings.trusted(), RATING_KEY, workspace, "ratings")
        ratings.quarantine(workspace)

    workspace.once(
        "ratings",
        fingerprint_table_files(spark, data_dir, ["ratings_train", "ratings_test"]),
        write_ratings,
    )
    enriched = with_ratings(
        read_films(spark, data_dir), BucketedTable.open(workspace, "ratings")
    )
    return workspace.write("films", enriched, "split").select(
        *KEYS, "imdb_id", "matched", *RATING_MEASURES
    )


@job
def ratings_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the join keys for which a naive ratings join would drop or duplicate rows."""
    return audit_join_keys(
        read_films(spark, data_dir), read_rating_versions(spark, data_dir), RATING_KEY
    ).selectExpr(
        *RATING_KEY,
        "n_rows as n_films",
        "n_side_rows as n_ratings",
        "n_versions",
        "try_multiply(n_rows, greatest(n_side_rows - 1, 0)) as extra_rows",
    )


@job
def apply_film_fixes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Overwrite individual values in the film tables with their latest manual correction.

    Writes the corrected `films` partitioned by split, and rejected fixes to `quarantine`.
    """
    corrected = store_corrected_films(
        Workspace(spark, out), data_dir, read_films(spark, data_dir), "quarantine"
    )
    return corrected.select(*KEYS, *FIXABLE_FIELDS, "n_fixed")


def store_corrected_films(
    workspace: Workspace, data_dir: str, films: DataFrame, quarantine_table: str
) -> DataFrame:
    """Write `films` with the latest fixes applied (counted in `n_fixed`), and rejected fixes to `quarantine_table`."""
    fixes = read_table(workspace.spark, data_dir, "film_fixes").withColumnRenamed(
        "film_id", "id"
    )

    def apply_fixes() -> DataFrame:
        patched = patch_values(
            films,
            checkpoint(resolve_fixes(fixes, "id", FIXABLE_FIELDS)),
            "id",
            FIXABLE_FIELDS,
        )
        return workspace.write(
            "films",
            patched.withColumn("n_fixed", F.size("applied")).drop("applied"),
            "split",
        )

    def quarantine_rejected_fixes() -> None:
        workspace.write(
            quarantine_table, find_rejected_fixes(fixes, films, "id", FIXABLE_FIELDS)
        )

    return run_concurrently(workspace.spark, apply_fixes, quarantine_rejected_fixes)[0]
