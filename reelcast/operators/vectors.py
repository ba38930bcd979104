"""Between named columns and the `features` vector that learners take."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler, VectorSlicer
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelcast.functions.numeric import collection_literal

MAX_NAMED_FEATURES = 200_000


def assemble(
    df: DataFrame, numbers: Sequence[str], indicators: Sequence[str] = ()
) -> DataFrame:
    """Add `features`: the `numbers` columns, then a 0/1 entry per name in the `indicators` array.

    Without any feature the vector holds one zero, so that a learner falls back to the mean.
    """
    blocks = list(numbers)
    if indicators:
        counter = CountVectorizerModel.from_vocabulary(
            list(indicators), "indicators", "_block", binary=True
        )
        df = counter.transform(df)
        blocks = [*blocks, "_block"]
    elif not numbers:
        df = df.withColumn("_block", F.lit(0.0))
        blocks = ["_block"]
    assembled = (
        VectorAssembler(inputCols=blocks, outputCol="features")
        .transform(df)
        .drop("_block")
    )
    return _with_size_metadata(assembled, max(1, len(numbers) + len(indicators)))


def assemble_sparse(
    df: DataFrame, positions: Column, values: Column, width: int, keep: Sequence[str]
) -> DataFrame:
    """The `keep` columns and a sparse `features` vector, from rising positions and their values."""
    layout = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(width).alias("size"),
        positions.cast("array<int>").alias("indices"),
        values.alias("values"),
    )
    # SQL can't cast a struct to a vector, but Arrow batches take on whatever type is declared for them.
    typed = df.select(*keep, layout.alias("features")).mapInArrow(
        lambda batches: batches,
        StructType([df.schema[name] for name in keep]).add("features", VectorUDT()),
    )
    return _with_size_metadata(typed, width)


def slice_features(df: DataFrame, positions: Sequence[int], name: str) -> DataFrame:
    """Add a vector of just these rising positions of `features`; of one zero if there are none."""
    if not len(positions):
        padded = df.withColumn("_zero", F.lit(0.0))
        return (
            VectorAssembler(inputCols=["_zero"], outputCol=name)
            .transform(padded)
            .drop("_zero")
        )
    return VectorSlicer(
        inputCol="features", outputCol=name, indices=list(map(int, positions))
    ).transform(df)


def get_vector_size(df: DataFrame) -> int:
    """The length of `features`, from the column's metadata if it is there."""
    declared = df.schema["features"].metadata.get("ml_attr", {}).get("num_attrs")
    return declared or df.select("features").first().features.size


def stored_entries(vector: Column | str) -> tuple[Column, Column]:
    """The positions and values that a sparse or dense vector stores; all other entries are 0."""
    parts = F.unwrap_udt(vector)
    values = parts["values"]
    return (
        F.coalesce(parts["indices"], F.sequence(F.lit(0), F.size(values) - 1)),
        values,
    )


def explode_vector(df: DataFrame, *keep: str) -> DataFrame:
    """Long form of `features`: the `keep` columns with the `position` and `value` of each stored entry."""
    return df.select(
        *keep,
        F.inline(F.arrays_zip(*stored_entries("features"))).alias("position", "value"),
    )


def vector_to_map(vector: Column | str) -> Column:
    """A vector as a map from position to value; absent positions are 0."""
    return F.map_from_arrays(*stored_entries(vector))


def dot(
    vector: Column | str, weights: Sequence[float], intercept: float = 0.0
) -> Column:
    """`intercept + vector . weights`, visiting only the stored entries."""
    return dot_by_model(vector, F.lit(0), [(weights, intercept)])


def dot_by_model(
    vector: Column | str,
    choice: Column | str,
    models: Sequence[tuple[Sequence[float], float]],
) -> Column:
    """`dot` with the `(weights, intercept)` that each row's `choice` points to, such as its fold's."""
    table = [[*map(float, weights), float(intercept)] for weights, intercept in models]
    chosen = F.get(collection_literal(table, "array<array<double>>"), choice)
    terms = F.zip_with(
        *stored_entries(vector), lambda position, value: F.get(chosen, position) * value
    )
    return F.aggregate(
        terms, F.element_at(chosen, -1), lambda total, term: total + term
    )


def _with_size_metadata(df: DataFrame, width: int) -> DataFrame:
    return df.withMetadata("features", {"ml_attr": {"num_attrs": width}})
