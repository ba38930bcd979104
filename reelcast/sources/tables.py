"""Schemas and readers for the input tables.

Table NAME is stored as the file or directory `NAME.parquet`. Batch jobs also accept `NAME.csv`
for flat tables, and `film_files.csv` may be a directory of raw delivered files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.sources.csv_files import read_csv, read_deliveries

FILM_FIELDS = {
    "id": "bigint",
    "belongs_to_collection": "string",
    "budget": "bigint",
    "genres": "string",
    "homepage": "string",
    "imdb_id": "string",
    "original_language": "string",
    "original_title": "string",
    "overview": "string",
    "popularity": "double",
    "poster_path": "string",
    "production_companies": "string",
    "production_countries": "string",
    "release_date": "string",
    "runtime": "double",
    "spoken_languages": "string",
    "status": "string",
    "tagline": "string",
    "title": "string",
    "keywords": "string",
    "cast_list": "string",
    "crew_list": "string",
}
LABELLED_FILM_FIELDS = {**FILM_FIELDS, "revenue": "bigint"}
RATING_FIELDS = {
    "imdb_id": "string",
    "popularity2": "double",
    "rating": "double",
    "total_votes": "double",
}
BOOSTER_PARAM_FIELDS = {
    "learning_rate": "double",
    "n_trees": "int",
    "max_depth": "int",
    "subsample": "double",
    "colsample": "double",
    "min_leaf_rows": "int",
}

TABLE_SCHEMAS = {
    "films_train": LABELLED_FILM_FIELDS,
    "films_test": FILM_FIELDS,
    "ratings_train": RATING_FIELDS,
    "ratings_test": RATING_FIELDS,
    "film_files": {
        "file_id": "bigint",
        "file_name": "string",
        "code_page": "string",
        "csv_bytes": "binary",
    },
    "film_fixes": {
        "fix_id": "bigint",
        "film_id": "bigint",
        "field_name": "string",
        "new_value": "string",
        "fixed_at": "timestamp",
    },
    "search_spaces": {
        "learner": "string",
        **{
            name: f"array<{data_type}>"
            for name, data_type in BOOSTER_PARAM_FIELDS.items()
        },
    },
    "search_trials": {
        "trial_id": "bigint",
        "search_id": "bigint",
        "learner": "string",
        "picks": "struct<{}>".format(
            ", ".join(f"{name}: int" for name in BOOSTER_PARAM_FIELDS)
        ),
        "loss": "double",
        "finished_at": "timestamp",
    },
    "stacked_scores": {
        "id": "bigint",
        "split": "string",
        "revenue": "bigint",
        "pred_a": "double",
        "pred_b": "double",
        "pred_c": "double",
    },
}


def to_ddl(fields: dict[str, str]) -> str:
    """Format column names and SQL types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())


def find_table_path(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Return the table's path, or None if it doesn't exist."""
    for suffix in (".parquet", ".csv"):
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
            f"{data_dir}/{name}{suffix}"
        )
        if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
            return f"{data_dir}/{name}{suffix}"
    return None


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table."""
    path = find_table_path(spark, data_dir, name)
    if path is None:
        raise FileNotFoundError(f"{data_dir} has neither {name}.parquet nor {name}.csv")
    if path.endswith(".parquet"):
        return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(path)
    return (
        read_deliveries(spark, path)
        if name == "film_files"
        else read_csv(spark, path, TABLE_SCHEMAS[name])
    )


def fingerprint_table_files(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> str:
    """Hash the names, sizes and modification times of the tables' files without reading their contents."""
    paths = [path for name in names if (path := find_table_path(spark, data_dir, name))]
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    metadata_hash = F.xxhash64(
        F.substring_index("path", "/", -1), "length", "modificationTime"
    )
    return files.agg(F.hex(F.bit_xor(metadata_hash))).collect()[0][0]


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read one input table as a stream of incoming Parquet files."""
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name])).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The streaming file source rejects a path to a single file, but accepts a glob matching only that name.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
