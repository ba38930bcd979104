"""Check that joins never shuffle bucketed lookup tables and that hot keys are spread across partitions."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelcast.operators import joins
from reelcast.operators.bucketed import BucketedTable
from reelcast.plans.ingest import enrich_with_stored_ratings
from reelcast.runtime import create_local_dataframe
from reelcast.sources.workspace import Workspace
from tests.compare import assert_same_rows
from tests.tables import append_parquet_file, write_tables

VALUES = {f"k{i}": i or None for i in range(100)}
LOOKUP_KEYS = [*[f"k{i}" for i in range(150)], *["k7", None, "hot but unknown"] * 300]


@pytest.fixture(scope="module")
def joined(spark):
    """Write a bucketed table, then join to it in a separate session with automatic broadcast joins disabled."""
    workspace = Workspace(spark)
    reader_session = spark.newSession()
    BucketedTable.write(
        create_local_dataframe(spark, VALUES.items(), "key string, value int"),
        ["key"],
        workspace,
        "it's side",
    )
    reader_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    lookup_table = BucketedTable.open(
        Workspace(reader_session, workspace.root), "it's side"
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "ROWS_PER_SALT", 50)
        return lookup_table.join_to(
            create_local_dataframe(
                reader_session, enumerate(LOOKUP_KEYS), "id int, key string"
            ),
            spread_by=["id"],
        )


def test_join_does_not_drop_or_duplicate_rows(spark, joined):
    assert_same_rows(
        joined, [(key, i, VALUES.get(key)) for i, key in enumerate(LOOKUP_KEYS)]
    )
    assert not spark.catalog.listTables()


def test_only_unbucketed_side_is_shuffled(joined, capsys):
    joined.select("*").explain("formatted")
    plan = capsys.readouterr().out
    (exchange_input,) = re.findall(r"\) Exchange\nInput (.*)", plan)
    assert "id#" in exchange_input and "value#" not in exchange_input
    assert "Bucketed: true" in plan and "ShuffledHashJoin" in plan


@pytest.mark.parametrize("key", ["k7", None])
def test_hot_key_is_spread_across_all_buckets(joined, key):
    partition_counts = Counter(
        row.task
        for row in joined.withColumn("task", F.spark_partition_id()).collect()
        if row.key == key
    )
    assert len(partition_counts) == 3 and max(partition_counts.values()) < 130


def test_ratings_are_rewritten_only_when_changed(spark, tmp_path):
    rating = {"imdb_id": "a", "rating": 1.0}
    film = {"id": 1, "imdb_id": "a"}
    data_dir = write_tables(
        tmp_path / "in",
        films_train=[film],
        films_test=[],
        ratings_train=[rating],
        ratings_test=[],
    )

    def run_enrichment() -> dict:
        return dict(
            enrich_with_stored_ratings(spark, data_dir, tmp_path / "out")
            .select("id", "rating")
            .collect()
        )

    assert run_enrichment() == {1: 1.0}
    append_parquet_file(data_dir, "films_train", [{"id": 2, "imdb_id": "b"}])
    assert (
        run_enrichment() == {1: 1.0, 2: None}
        and not (tmp_path / "out" / "_replaced" / "ratings").exists()
    )
    append_parquet_file(data_dir, "ratings_train", [{"imdb_id": "b", "rating": 2.0}])
    assert run_enrichment() == {1: 1.0, 2: 2.0}
