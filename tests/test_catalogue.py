"""Tests for exporting and loading the catalogue as four CSV files. All films and files here are synthetic."""

from __future__ import annotations

import random

from reelcast.operators import bucketed, joins
from reelcast.plans.catalogue import CATALOGUE_TABLES, load_catalogue_csv
from reelcast.sources import csv_files
from reelcast.sources.workspace import Workspace
from tests.compare import assert_same_rows, run_sql
from tests.tables import write_tables


def test_chunked_load_matches_reference_sql(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "WHOLE_FILE_BYTES", 100_000)
    assert_same_rows(
        load_catalogue_csv(spark, data_dir, tmp_path),
        run_sql(data_dir, "load_catalogue_csv")[1],
    )
    assert sorted(
        file.stem for file in (tmp_path / "csv").glob("*.csv") if file.is_file()
    ) == sorted(CATALOGUE_TABLES)
    assert sorted(
        partition_dir.name for partition_dir in (tmp_path / "films").glob("split=*")
    ) == ["split=test", "split=train"]


def test_round_trip_preserves_text_except_null_markers(spark, tmp_path):
    preserved_titles = [
        '"',
        ' "a"" ',
        "\\",
        'x\r\n7,"looks like a record"\n',
        "\n\n",
        "\r",
        "\ufeffmark",
        " NA",
        "n/a",
    ]
    titles = [*preserved_titles, "", "NA", "null", None]
    films = [
        {"id": -i, "title": title, "crew_list": title, "runtime": 1e-320}
        for i, title in enumerate(titles)
    ]
    data_dir = write_tables(
        tmp_path, films_train=[], films_test=films, ratings_train=[], ratings_test=[{}]
    )
    actual_df = load_catalogue_csv(spark, data_dir).select(
        "record_no", "title", "crew_list", "runtime", "revenue"
    )
    expected = [
        (12 - i, title, title, 1e-320, None)
        for i, title in enumerate(preserved_titles + [None] * 4)
    ]
    assert_same_rows(actual_df, expected, tolerance=0)


def test_large_ratings_join_does_not_shuffle_film_text(spark, tmp_path, monkeypatch):
    def get_shuffle_write_bytes() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            spark._jsc.sc().statusStore().executorSummary("driver").totalShuffleWrite()
        )

    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(bucketed, "RECORDS_PER_RUN", 16)
    rng = random.Random(0)
    films_csv = "id,imdb_id,overview\n" + "".join(
        f"{film_id},k{film_id % 3},{rng.randbytes(5000).hex()}\n"
        for film_id in range(200)
    )
    for name, text in zip(
        CATALOGUE_TABLES,
        [films_csv, "id\n7\n", "imdb_id,rating\nk0,0\nk1,1\n", ""],
        strict=True,
    ):
        (tmp_path / f"{name}.csv").write_text(text)
    bytes_before = get_shuffle_write_bytes()
    actual_df = load_catalogue_csv(spark, str(tmp_path), tmp_path / "out", export=False)
    assert get_shuffle_write_bytes() - bytes_before < len(films_csv) / 4
    expected = [
        ("train", film_id, film_id, [0.0, 1.0, None][film_id % 3])
        for film_id in range(200)
    ] + [("test", 0, 7, None)]
    assert_same_rows(actual_df.select("split", "record_no", "id", "rating"), expected)


def test_loading_existing_files_preserves_order_and_quarantines_bad_records(
    spark, tmp_path
):
    csv_by_table = {
        "films_train": "imdb_id,id,revenue\nb,9,1\n\na,2,2\na,x,3\nc,5,4\n",
        "films_test": "id,imdb_id\n",
        "ratings_train": "imdb_id,rating\na,1.5\nb,2\nb,3\nc,good\n",
        "ratings_test": "",
    }
    for name, text in csv_by_table.items():
        (tmp_path / f"{name}.csv").write_text(text)
    actual_df = load_catalogue_csv(spark, str(tmp_path), tmp_path / "out", export=False)
    expected = [(0, 9, False, None), (1, 2, True, 1.5), (3, 5, False, None)]
    assert_same_rows(actual_df.select("record_no", "id", "matched", "rating"), expected)
    quarantined_df = (
        Workspace(spark, tmp_path / "out")
        .read("quarantine")
        .select("record_no", "record")
    )
    assert_same_rows(quarantined_df, [(2, "a,x,3"), (3, "c,good")])
