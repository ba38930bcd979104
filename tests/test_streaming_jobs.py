"""Tests that streaming results are unaffected by micro-batch boundaries, restarts and replays."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import StreamingQueryException

from reelcast.jobs import all_jobs
from reelcast.plans.films import FIXABLE_FIELDS, KEYS
from reelcast.sources.workspace import Workspace
from tests import brute_force
from tests.compare import assert_same_rows, run_sql
from tests.tables import append_parquet_file, may_timestamp, write_tables


@pytest.fixture
def interrupted(spark, tables, tmp_path, monkeypatch):
    """Return a runner that streams three files of shuffled rows, crashes after writing the second batch and restarts."""

    def run_with_restart(job_name: str, source_table: str):
        rows = random.Random(0).sample(tables[source_table], len(tables[source_table]))
        data_dir = write_tables(tmp_path / "in", **tables | {source_table: rows[0::3]})
        append_parquet_file(data_dir, source_table, rows[1::3])
        written_tables = []

        def inject_failure(write):
            def failing_write(workspace, table, *args):
                write(workspace, table, *args)
                written_tables.append(table)
                if written_tables.count(table) == 2:
                    raise OSError("lost after writing, before committing")

            return failing_write

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="before committing"
        ):
            for method in ("append", "snapshot", "replace_partitions"):
                patch.setattr(
                    Workspace, method, inject_failure(getattr(Workspace, method))
                )
            all_jobs()[job_name](spark, data_dir, tmp_path / "out", files_per_batch=1)
        append_parquet_file(data_dir, source_table, rows[2::3])
        return all_jobs()[job_name](
            spark, data_dir, tmp_path / "out", files_per_batch=1
        )

    return run_with_restart


@pytest.mark.parametrize(
    ("name", "streamed"),
    [
        ("stream_fit_statistics", "films_train"),
        ("stream_top_items", "films_train"),
        ("stream_search_progress", "search_trials"),
    ],
)
def test_running_statistics_match_sql_after_restart(
    interrupted, data_dir, name, streamed
):
    assert_same_rows(interrupted(name, streamed), run_sql(data_dir, name)[1])


def test_fixes_are_applied_to_stored_films(spark, interrupted, data_dir, tmp_path):
    assert_same_rows(
        interrupted("stream_film_fixes", "film_fixes"),
        run_sql(data_dir, "stream_film_fixes")[1],
    )
    stored_df = spark.read.parquet(f"{tmp_path}/out/films").select(
        *KEYS, *FIXABLE_FIELDS
    )
    assert_same_rows(
        stored_df, [row[:-1] for row in run_sql(data_dir, "apply_film_fixes")[1]]
    )


@pytest.mark.parametrize(
    ("name", "streamed", "stored", "options"),
    [
        ("stream_film_fixes", "film_fixes", "films", {"films_per_bucket": 10}),
        ("stream_search_progress", "search_trials", "progress", {"n_buckets": 4}),
    ],
)
def test_single_row_batch_rewrites_one_bucket(
    spark, tmp_path, name, streamed, stored, options
):
    base_event = {
        "field_name": "status",
        "new_value": "new",
        "finished_at": may_timestamp(1),
    }
    rows = [
        base_event | dict.fromkeys(["fix_id", "film_id", "trial_id", "search_id"], i)
        for i in range(40)
    ]
    films = [{"id": i} for i in range(40)]
    data_dir = write_tables(
        tmp_path / "in", films_train=films, films_test=[], **{streamed: rows[1:]}
    )

    def run_and_list_files(expected_count: int) -> set:
        assert (
            all_jobs()[name](spark, data_dir, tmp_path / "out", **options).count()
            == expected_count
        )
        return set((tmp_path / "out" / stored).glob("*/*.parquet"))

    files_before = run_and_list_files(39)
    append_parquet_file(data_dir, streamed, rows[:1])
    assert len({file.parent for file in files_before}) == 4
    assert len({file.parent for file in files_before ^ run_and_list_files(40)}) == 1


def test_film_scores_match_reference_after_restart(interrupted, tables):
    train = brute_force.join_films_with_ratings(tables, "train")
    test = brute_force.join_films_with_ratings(tables, "test")
    model = brute_force.BaselineFeatures(
        train,
        brute_force.NUMERIC_COLUMNS + brute_force.RATING_COLUMNS,
        flags=(),
        genres=False,
    )
    expected = zip(
        [film["id"] for film in test], model.predict_revenue(test), strict=True
    )
    assert_same_rows(interrupted("stream_score_films", "films_test"), expected)


def test_scores_valid_csv_records_and_quarantines_invalid(
    spark, interrupted, tables, tmp_path
):
    records = [
        (file["file_id"], record)
        for file in tables["film_files"]
        for record in brute_force.parse_delivery_file(file)
    ]
    valid_films = [
        record | {"file_id": file_id}
        for file_id, record in records
        if isinstance(record, dict)
    ]
    revenues = brute_force.BaselineFeatures(tables["films_train"]).predict_revenue(
        valid_films
    )
    expected = [
        (film["file_id"], film["id"], revenue)
        for film, revenue in zip(valid_films, revenues, strict=True)
    ]
    assert_same_rows(interrupted("stream_score_csv_deliveries", "film_files"), expected)
    quarantine_df = Workspace(spark, tmp_path / "out").read_batches(
        "quarantine", "file_id bigint, reason string"
    )
    assert_same_rows(
        quarantine_df.drop("batch"),
        [pair for pair in records if isinstance(pair[1], str)],
    )


def test_film_encodings_match_reference_after_restart(interrupted, tables):
    train = brute_force.join_films_with_ratings(tables, "train")
    test = brute_force.join_films_with_ratings(tables, "test")
    expected = brute_force.entries("counts", train, test, ["id"])
    assert_same_rows(interrupted("stream_encode_films", "films_test"), expected)
