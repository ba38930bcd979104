"""Helpers for building test input tables. All rows defined here, including corrupt ones, are synthetic."""

from __future__ import annotations

import csv
import io
import os
from datetime import UTC, datetime
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.operators.vectors import assemble
from reelcast.runtime import checkpoint
from reelcast.sources.tables import (
    BOOSTER_PARAM_FIELDS,
    FILM_FIELDS,
    LABELLED_FILM_FIELDS,
    TABLE_SCHEMAS,
)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<int>": pa.list_(pa.int32()),
    "array<double>": pa.list_(pa.float64()),
    TABLE_SCHEMAS["search_trials"]["picks"]: pa.struct(
        dict.fromkeys(BOOSTER_PARAM_FIELDS, pa.int32())
    ),
}


def supplied_data_dir(scale_factor: str) -> Path:
    """Return the directory of the supplied tables for a scale factor, such as sf0.01."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / scale_factor


def read_rows(folder, table_name: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()


def append_parquet_file(folder, table_name: str, rows: list[dict]) -> None:
    """Append a Parquet part file to a table. Columns missing from a row are written as null."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {
            column: ARROW_TYPES[dtype]
            for column, dtype in TABLE_SCHEMAS[table_name].items()
        }
    )
    pq.write_table(
        pa.Table.from_pylist(rows, schema),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(folder, **tables: list[dict]) -> str:
    for table_name, rows in tables.items():
        append_parquet_file(folder, table_name, rows)
    return str(folder)


def make_film_csv(header, records: list[dict], line_terminator: str = "\n") -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, list(header), lineterminator=line_terminator)
    writer.writeheader()
    writer.writerows(records)
    return buffer.getvalue()


def format_name_list(*names) -> str:
    return repr([{"id": i, "name": name} for i, name in enumerate(names)])


def may_timestamp(day: int, hour: int = 12) -> datetime:
    return datetime(2024, 5, day, hour, tzinfo=UTC)


_ID_IN_BOTH_SPLITS = 9_000_002
_EDGE_CASE_FILMS = [
    {"id": -7},
    {
        "id": _ID_IN_BOTH_SPLITS,
        "budget": -1,
        "popularity": -5.0,
        "runtime": nan,
        "imdb_id": "twice",
        "homepage": "null",
        "status": "null",
        "release_date": "2/29/1900",
        "genres": format_name_list("Saga", "Saga", "saga ", None, ""),
        "keywords": format_name_list(
            "a=b.c`d",
            "None",
            'it\'s "x"\\',
            "\U000e0001\ufeff\x7f\n",
            "{'name': 'inner'}, {",
        ),
        "cast_list": "[{'character': \"'name': 'decoy'\", 'id': 1}, {}]",
        "crew_list": "[{'name': 'whole'}] and more",
        "production_companies": "{'name': 'not a list'}",
        "spoken_languages": "",
        "title": " ",
        "overview": "İstanbul ΟΔΟΣ e\u0301te\u0301 vi_2 \U0001f3ac vi, vi",
    },
    {
        "id": 2**62 + 1,
        "budget": 0,
        "popularity": inf,
        "runtime": -0.0,
        "imdb_id": "same but for NaN",
        "original_language": "",
        "release_date": "1/1/1001",
        "genres": ' [ {"name" : "Saga", "id": -1.5,} , ] ',
        "title": "a  b\u00a0c\td ",
        "tagline": "",
    },
    {
        "id": 2**62 + 2,
        "popularity": -0.5,
        "runtime": -inf,
        "release_date": "1/1/15\n",
        "genres": "[]",
    },
    {"id": 2**62 + 3, "release_date": "1000/1/1", "imdb_id": "TWICE"},
]

EDGE_CASE_ROWS = {
    "films_train": [
        film | {"revenue": revenue}
        for film, revenue in zip(_EDGE_CASE_FILMS, [5, 0, 10**8, -3, None], strict=True)
    ],
    "films_test": [
        *_EDGE_CASE_FILMS[1:],
        {"id": 9_000_003, "genres": format_name_list("only in test"), "budget": 10**9},
    ],
    "ratings_train": [
        {"imdb_id": "twice", "rating": 1.0},
        {"imdb_id": "twice"},
        {"imdb_id": "same but for NaN", "rating": 2.0, "total_votes": nan},
        {"imdb_id": "same but for NaN", "rating": 2.0, "popularity2": inf},
        {"rating": 3.0},
    ],
    "ratings_test": [{"imdb_id": "twice"}, {"imdb_id": "twice"}],
    "film_files": [
        {
            "file_id": -1,
            "file_name": "empty.csv",
            "code_page": "utf-8",
            "csv_bytes": b"",
        },
        {
            "file_id": -2,
            "file_name": "numbers.csv",
            "code_page": "unheard of",
            "csv_bytes": make_film_csv(
                LABELLED_FILM_FIELDS,
                [
                    {
                        "id": "007",
                        "budget": "-0",
                        "popularity": ".5",
                        "runtime": "1E2",
                        "title": ' "x",\r\ny\\',
                    },
                    {
                        "id": 7,
                        "revenue": -(2**63),
                        "tagline": "NA ",
                        "status": "N/A",
                        "overview": "@",
                    },
                    {"id": 2**63},
                    {"id": "+1"},
                    {"id": 1, "runtime": "inf"},
                    {"id": 1, "budget": " 5"},
                    {"id": "NULL"},
                ],
                "\r\n",
            )
            .encode()
            .replace(b"@", b"\xe4\xb8 \xff"),
        },
        {
            "file_id": -3,
            "file_name": "empty.csv",
            "code_page": "windows-1252",
            "csv_bytes": (
                "\n" + make_film_csv(FILM_FIELDS, [{"id": 1, "title": "@"}] * 2) + " "
            )
            .encode()
            .replace(b"@", b"\x80\x81"),
        },
    ],
    "film_fixes": [
        {
            "fix_id": -1,
            "film_id": _ID_IN_BOTH_SPLITS,
            "field_name": "status",
            "new_value": "dated",
            "fixed_at": may_timestamp(1),
        },
        {
            "fix_id": 10**9,
            "film_id": _ID_IN_BOTH_SPLITS,
            "field_name": "status",
            "new_value": "undated",
        },
        {"fix_id": -2, "film_id": -7, "field_name": "genres", "new_value": ""},
        {"fix_id": -3, "film_id": -7, "field_name": "genres", "new_value": "lower id"},
        {
            "fix_id": -4,
            "film_id": -7,
            "field_name": "genres",
            "fixed_at": may_timestamp(9),
        },
        {"fix_id": -5, "film_id": -7, "field_name": "Status", "new_value": "x"},
    ],
    "search_trials": [
        {
            "trial_id": -1,
            "search_id": -1,
            "learner": "boost_a",
            "loss": -inf,
            "finished_at": may_timestamp(1, 23),
        },
        {
            "trial_id": -2,
            "search_id": -2,
            "learner": "nobody",
            "loss": 9.0,
            "picks": {"n_trees": 0},
        },
        {
            "trial_id": -3,
            "search_id": -3,
            "learner": "boost_c",
            "loss": 9.0,
            "picks": {"n_trees": 3, "max_depth": -1},
        },
    ],
    "stacked_scores": [
        {
            "id": -1,
            "split": "train",
            "revenue": -1,
            "pred_a": 1.0,
            "pred_b": 1.0,
            "pred_c": 1.0,
        },
        {
            "id": -2,
            "split": "train",
            "revenue": 0,
            "pred_a": 0.0,
            "pred_b": inf,
            "pred_c": -50.0,
        },
        {"id": -3, "split": "TEST", "pred_a": 1.0, "pred_b": 1.0, "pred_c": 1.0},
        {
            "id": -4,
            "split": "test",
            "revenue": 5,
            "pred_a": 1.0,
            "pred_b": 1.0,
            "pred_c": -inf,
        },
    ],
}


def make_random_training_df(spark: SparkSession, n_rows: int) -> DataFrame:
    """Generate a training DataFrame with three partitions, four folds, five varied numeric features and twelve indicators."""
    numeric_features = {
        "even": F.rand(1),
        "signed": F.randn(2),
        "steps": F.floor(F.rand(3) * 5).cast("double"),
        "mostly_zero": F.greatest(F.rand(4) - 0.7, F.lit(0.0)),
        "fixed": F.lit(1.0),
    }
    indicator_names = [f"item_{i}" for i in range(12)]
    indicator_exprs = [
        F.when(F.rand(10 + i) < 0.5 / (i + 1), name)
        for i, name in enumerate(indicator_names)
    ]
    active_indicators = F.array_compact(F.array(*indicator_exprs))
    df = spark.range(0, n_rows, 1, 3).withColumns(
        numeric_features | {"indicators": active_indicators, "fold": F.col("id") % 4}
    )
    label = F.expr(
        "3 * even + sin(signed) * steps + 4 * mostly_zero + size(indicators) + randn(5) / 3"
    )
    df = assemble(
        df.withColumn("label", label), list(numeric_features), indicator_names
    )
    return checkpoint(df.select("id", "fold", "label", "features"))
