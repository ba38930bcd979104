"""Test CSV schema inference against a pure Python reference. All files are synthetic, and some are malformed."""

from __future__ import annotations

import csv
import io
import re
from collections import Counter, defaultdict

import pytest
from pyspark.errors import PySparkException

from reelcast.runtime import create_local_dataframe
from reelcast.sources import csv_chunks, csv_files
from reelcast.sources.csv_files import NULL_TOKENS, split_into_blocks
from reelcast.sources.csv_types import (
    fields_from_profile,
    profile_columns,
    read_csv_with_inferred_schema,
)
from reelcast.sources.tables import LABELLED_FILM_FIELDS
from tests.compare import assert_same_rows

CELL_CATEGORIES = ["missing", "integers", "decimals", "texts"]


def classify_cell(cell: str) -> str:
    if cell in NULL_TOKENS:
        return "missing"
    if re.fullmatch("-?[0-9]+", cell) and -(2**63) <= int(cell) < 2**63:
        return "integers"
    return (
        "decimals"
        if re.fullmatch(r"[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?", cell)
        else "texts"
    )


def make_csv_blocks(spark, *contents: str):
    rows = [(file_id, "utf-8", text.encode()) for file_id, text in enumerate(contents)]
    return split_into_blocks(
        create_local_dataframe(
            spark, rows, "file_id long, code_page string, csv_bytes binary"
        )
    )


@pytest.mark.job("infer_delivery_types")
def test_profile_counts_all_cells_and_infers_declared_types(result, workspace, tables):
    csv.field_size_limit(2**30)
    counts = defaultdict(Counter)
    for file in tables["film_files"]:
        codec = (
            file["code_page"]
            if file["code_page"] in ("gbk", "windows-1252")
            else "utf-8"
        )
        text = file["csv_bytes"].decode(codec, "replace").removeprefix("\ufeff")
        header, *records = [
            cells for cells in csv.reader(io.StringIO(text, newline="")) if cells
        ] or [[]]
        for i, name in enumerate(header):
            counts[name].update(
                classify_cell(cells[i])
                for cells in records
                if len(cells) == len(header)
            )
    expected = [
        (name, counter.total(), *(counter[category] for category in CELL_CATEGORIES))
        for name, counter in counts.items()
    ]
    assert_same_rows(
        result.select(
            "name", "n_cells", *[f"n_{category}" for category in CELL_CATEGORIES]
        ),
        expected,
    )
    assert workspace.load("fields").items() >= LABELLED_FILM_FIELDS.items()
    assert (
        dict(result.select("name", "declared_kind").dropna().collect())
        == LABELLED_FILM_FIELDS
    )


def test_infers_string_only_when_text_fraction_exceeds_threshold(spark):
    blocks = make_csv_blocks(
        spark,
        "few,many,huge,none\n1,1,1,\n2,x,99999999999999999999,NA\n3,y,1,\nx,2.5,1,\n,,,\nx\n",
    )
    assert list(fields_from_profile(profile_columns(blocks)).values()) == [
        "string",
        "string",
        "double",
        "string",
    ]
    assert list(fields_from_profile(profile_columns(blocks, 0.25)).values()) == [
        "bigint",
        "string",
        "bigint",
        "string",
    ]


def test_widens_to_double_only_when_non_integer_fraction_exceeds_threshold(spark):
    blocks = make_csv_blocks(spark, "one,two\n1,1\n2,2\n3,x\n0.5,0.5\n")
    assert fields_from_profile(profile_columns(blocks, 0.25)) == {
        "one": "bigint",
        "two": "double",
    }


def test_profiles_empty_and_header_only_files(spark):
    assert_same_rows(
        profile_columns(make_csv_blocks(spark, "", "\n", "a")),
        [("a", 0, 0, 0, 0, 0, 0, 0, "string")],
    )
    assert fields_from_profile(profile_columns(make_csv_blocks(spark))) == {}


def test_schema_inference_includes_last_chunk_of_large_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "WHOLE_FILE_BYTES", 100)
    monkeypatch.setattr(csv_chunks, "CHUNK_BYTES", 1000)
    monkeypatch.setattr(csv_chunks, "BLOCK_BYTES", 300)
    body = "".join(f'{i},{i},0{i},"1\n2"\n' for i in range(300))
    (tmp_path / "large.csv").write_text(
        f'record_no,reason,"a.b, `c`",record\n{body}300,0.5,x,\n'
    )
    (tmp_path / "small.csv").write_text("reason,record_no\n7,-1\n")
    df = read_csv_with_inferred_schema(spark, str(tmp_path))
    assert df.dtypes == [
        ("reason", "double"),
        ("record_no", "bigint"),
        ("a.b, `c`", "string"),
        ("record", "string"),
    ]
    expected = [(float(i), i, f"0{i}", "1\n2") for i in range(300)] + [
        (0.5, 300, "x", None),
        (7.0, -1, None, None),
    ]
    assert_same_rows(df.toDF(*"abcd"), expected)


def test_read_fails_on_column_count_mismatch(spark, tmp_path):
    (tmp_path / "short.csv").write_text("x,y\n1,2\n3\n")
    with pytest.raises(PySparkException, match="record 2 of .*short.csv"):
        read_csv_with_inferred_schema(spark, str(tmp_path)).count()
