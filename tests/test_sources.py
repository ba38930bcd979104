"""Tests for workspaces, CSV ingestion, the shared folder and the CLI."""

from __future__ import annotations

import csv
import io
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reelcast.__main__ import main
from reelcast.plans.features import load_or_build_features
from reelcast.plans.searches import read_space
from reelcast.runtime import collect_at_most, create_local_dataframe, get_shared_folder
from reelcast.sources.csv_files import NULL_TOKENS, validate_records, read_csv
from reelcast.sources.tables import read_table
from reelcast.sources.workspace import Workspace
from tests.compare import assert_same_rows
from tests.tables import append_parquet_file, write_tables

FIELDS = {"id": "bigint", "note": "string", "size": "double"}


def test_failed_overwrite_preserves_previous_table(spark, tmp_path):
    workspace = Workspace(spark, tmp_path)
    assert not workspace.has("numbers")
    workspace.write("numbers", spark.range(2))
    with pytest.raises(PySparkException):
        workspace.write(
            "numbers",
            spark.range(5).select(F.raise_error("lost").cast("long").alias("id")),
        )
    assert workspace.read("numbers").count() == 2
    workspace.write("numbers", spark.range(3))
    assert spark.read.parquet(f"{tmp_path}/numbers").count() == 3
    assert spark.read.parquet(f"{tmp_path}/_replaced/numbers/v1").count() == 2


def test_save_does_not_overwrite_unmanaged_folder(spark, tmp_path):
    (tmp_path / "notes").mkdir()
    with pytest.raises(FileExistsError, match="in the way"):
        Workspace(spark, tmp_path).save("notes", {})


@pytest.mark.parametrize("renames_before_crash", [1, 2, 3, 4])
def test_partition_overwrite_recovers_after_crash(
    spark, tmp_path, monkeypatch, renames_before_crash
):
    workspace = Workspace(spark, tmp_path)
    original_rename = Workspace._rename
    completed_renames = []
    workspace.write(
        "table", spark.range(3).selectExpr("id as part", "'old' as value"), "part"
    )

    def failing_rename(*args):
        if len(completed_renames) == renames_before_crash:
            raise OSError("lost")
        completed_renames.append(original_rename(*args))

    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(Workspace, "_rename", failing_rename)
        workspace.replace_partitions(
            "table", spark.range(2).selectExpr("id as part", "'new' as value"), "part"
        )
    Workspace(spark, tmp_path).finish_replacing("table")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/table"), [("new", 0), ("new", 1), ("old", 2)]
    )


def test_empty_partitioned_table_preserves_schema(spark):
    workspace = Workspace(spark)
    workspace.write(
        "none", create_local_dataframe(spark, [], "split string, id bigint"), "split"
    )
    assert workspace.read("none").dtypes == [("split", "string"), ("id", "bigint")]
    assert workspace.root.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_snapshots_prune_only_their_own_versions(spark, tmp_path):
    Workspace(spark, tmp_path).snapshot("state", spark.range(1))
    workspace = Workspace(spark, tmp_path)
    for n_rows in (2, 3, 4):
        workspace.snapshot("state", spark.range(n_rows))
    assert sorted(
        folder.name for folder in (tmp_path / "_replaced" / "state").iterdir()
    ) == ["v1"]
    assert workspace.read("state").count() == 4


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_bounded_collect_fails_rather_than_truncates(spark):
    with pytest.raises(ValueError, match="more than 2 things"):
        collect_at_most(spark.range(3), 2, "things")


def test_csv_round_trip(spark):
    rows = [(1, ' a "b",\nc\\', 1.5), (2, "#N/A", None)]
    folder = Workspace(spark).write_csv(
        "notes",
        create_local_dataframe(spark, rows, "id bigint, note string, size double"),
    )
    assert_same_rows(read_csv(spark, folder, FIELDS), [rows[0], (2, None, None)])


def test_reads_csv_deliveries_partitioned_by_code_page(spark, tmp_path):
    notes = {"gbk": "电影", "windows-1252": "café €", "utf-8": "кино"}
    for code_page, note in notes.items():
        folder = tmp_path / "film_files.csv" / f"code_page={code_page}"
        folder.mkdir(parents=True)
        (folder / "one.csv").write_bytes(f"note,id\r\n{note},1\r\n".encode(code_page))
    records_df = validate_records(
        read_table(spark, str(tmp_path), "film_files"), FIELDS
    )
    assert_same_rows(
        records_df.select(*FIELDS, "reason"),
        [(1, note, None, None) for note in notes.values()],
    )


def test_read_table_supports_csv_files(spark, tmp_path):
    (tmp_path / "ratings_test.csv").write_text(
        "imdb_id,popularity2,rating,totalVotes\nfx1,1.5,#N/A,20\n"
    )
    assert_same_rows(
        read_table(spark, str(tmp_path), "ratings_test"), [("fx1", 1.5, None, 20.0)]
    )
    with pytest.raises(FileNotFoundError, match="ratings_train.parquet"):
        read_table(spark, str(tmp_path), "ratings_train")


def test_full_search_spaces_are_opt_in(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="search_spaces"):
        read_space(spark, str(tmp_path), "boost_c")
    assert (
        max(read_space(spark, str(tmp_path), "boost_c", full_spaces=True)["n_trees"])
        == 1200
    )


def test_rejects_cached_features_when_input_changes(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        films_train=[{"id": 1, "budget": 5}],
        films_test=[{"id": 2, "budget": 7}],
    )
    workspace = Workspace(spark, tmp_path / "out")
    assert [
        load_or_build_features(spark, data_dir, "basic", workspace).rows.count()
        for _ in range(2)
    ] == [2, 2]
    append_parquet_file(data_dir, "films_test", [{"id": 3}])
    with pytest.raises(ValueError, match="built from other input"):
        load_or_build_features(spark, data_dir, "basic", workspace)


def test_csv_parsing_matches_stdlib_on_random_input(spark):
    # Fuzz with random text, most of which is malformed CSV.
    rng = random.Random(0)
    tokens = ["a", " ", ",", ",", '"', '"', '""', "\n", "\r\n", "\\", "NA", "é"]
    texts = [
        "x,y\n" + "".join(rng.choices(tokens, k=rng.randrange(30))) for _ in range(1500)
    ]
    expected = []
    for file_id, text in enumerate(texts):
        for cells in filter(None, list(csv.reader(io.StringIO(text, newline="")))[1:]):
            values = [
                None if cell in NULL_TOKENS else cell for cell in [*cells, ""][:2]
            ]
            expected.append(
                (file_id, *values, None if len(cells) == 2 else "bad_width")
            )
    rows = [(file_id, "utf-8", text.encode()) for file_id, text in enumerate(texts)]
    files_df = create_local_dataframe(
        spark, rows, "file_id int, code_page string, csv_bytes binary"
    )
    records_df = validate_records(files_df, {"x": "string", "y": "string"})
    assert_same_rows(records_df.select("file_id", "x", "y", "reason"), expected)


def test_cli_runs_job_with_options(spark, data_dir, tmp_path, capsys):
    main(["contiguous_folds", data_dir, "--out", str(tmp_path), "--set", "k=3"])
    output_path = Path(capsys.readouterr().out.rpartition("Result: ")[2].strip())
    assert {row.fold for row in spark.read.parquet(str(output_path)).collect()} == {
        0,
        1,
        2,
    }
    with pytest.raises(SystemExit):
        main(["contiguous_folds", data_dir, "--set", "folds=3"])
    assert "takes these options: k" in capsys.readouterr().err
