"""Transform raw rows into a scaled feature table, as configured by a `Recipe`.

Fitting computes imputation values from the raw rows, then derives all features once into a narrow
unscaled table. Ranges, vocabularies and the scaled output are all computed from that table, so the
raw list strings are parsed only once and never shuffled.

Measures can be joined from a lookup table by an `enrich` function. It runs after the wide text
columns have been reduced to features, so that a shuffle join moves only narrow rows.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any, Literal

from pyspark.ml import Estimator, Model
from pyspark.ml.util import (
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcast.functions.dates import (
    extract_date_parts,
    mixed_date,
    month_first_date,
    extract_raw_year,
)
from reelcast.functions.numeric import TRANSFORMS
from reelcast.functions.records import RecordListSpec
from reelcast.functions.text import (
    char_count,
    indicator_name,
    indicator_names,
    presence,
    printed_word_length,
    word_count,
)
from reelcast.operators.encoding import Ranges, column_ranges, min_max_scale
from reelcast.operators.feature_table import FeatureTable
from reelcast.operators.imputation import (
    column_means,
    column_modes,
    fill_nulls,
    finite_or_null,
)
from reelcast.operators.lists import extract_list_items
from reelcast.operators.profiling import NullCounter
from reelcast.operators.table import failed_checks
from reelcast.operators.vocabulary import Vocabulary, learn_vocabulary
from reelcast.runtime import checkpoint, run_concurrently, ensure_parallelism
from reelcast.sources.workspace import Workspace

Step = Callable[[DataFrame], DataFrame]


def unchanged(df: DataFrame) -> DataFrame:
    """Return `df` as is. This is the default `enrich` step for recipes without a lookup table."""
    return df


@dataclass(frozen=True)
class ListFeatures(RecordListSpec):
    """Feature configuration for a list column."""

    top: int | None = (
        None  # Number of most frequent items to encode as indicators; None encodes all.
    )
    count_as: str | None = None  # Name of the record count feature.


@dataclass(frozen=True)
class Recipe:
    """Configuration that maps input columns to features."""

    keys: Sequence[str]  # Columns that uniquely identify a row.
    label: str | None = None  # Passed through if present; never used as a feature.
    measures: Sequence[str] = ()  # Numeric columns, imputed with the mean.
    categories: Sequence[str] = ()  # One-hot encoded, imputed with the mode.
    nullable_categories: Sequence[
        str
    ] = ()  # One-hot encoded, with nulls as the category 'null'.
    flags: Sequence[str] = ()  # Encoded only as present or absent.
    lists: Sequence[ListFeatures] = ()  # Imputed with the most frequent whole list.
    texts: Sequence[str] = ()  # Produce len_ and words_ features.
    printed_words: bool = False  # Use `printed_word_length` for words_.
    date: str | None = None  # Imputed with the most frequent raw string.
    # 'parts': six numeric date parts. 'calendar': indicators for the month and the raw year.
    # 'mixed_calendar': the same with four-digit years, for month-first and year-first dates.
    date_features: Literal["parts", "calendar", "mixed_calendar"] = "parts"
    calendar_prefix: str = "date"
    logs: dict[str, str] = field(
        default_factory=dict
    )  # Numeric feature -> 'ln' or 'ln1p'.


class FeatureRecipe(Estimator):
    """Estimator that learns imputation values, vocabularies and ranges from the input rows only."""

    def __init__(self, recipe: Recipe):
        super().__init__()
        self.recipe = recipe

    def _fit(self, dataset: DataFrame) -> FittedRecipe:
        return self.fit_encode(dataset)[0]

    def fit_encode(
        self,
        df: DataFrame,
        enrich: Step = unchanged,
        materialize: Step = checkpoint,
        null_counter: NullCounter | None = None,
    ) -> tuple[FittedRecipe, FeatureTable]:
        """Fit on `df` and encode it. `materialize` persists the unscaled table and returns the persisted copy.

        In the same pass, `null_counter` counts missing values in columns from `df` or added by `enrich`.
        """
        fills = _compute_fill_values(df, enrich, self.recipe)
        unscaled_df = materialize(
            _derive_features(df, enrich, self.recipe, fills, null_counter)
        )
        limits = {spec.column: spec.top for spec in self.recipe.lists if spec.top}
        ranges, (vocabulary, learned_indicators) = run_concurrently(
            df.sparkSession,
            lambda: column_ranges(
                unscaled_df, _numeric_feature_names(unscaled_df, self.recipe)
            ),
            lambda: learn_vocabulary(unscaled_df, limits),
        )
        non_constant_ranges = {
            name: (low, high) for name, (low, high) in ranges.items() if low != high
        }
        fitted = FittedRecipe(self.recipe, fills, non_constant_ranges, vocabulary)
        return fitted, fitted.scale(
            unscaled_df.withColumn("indicators", learned_indicators)
        )


class FittedRecipe(Model, MLReadable, MLWritable):
    """A recipe and its fitted state. Features that were constant during fitting are dropped."""

    def __init__(
        self,
        recipe: Recipe,
        fills: dict[str, Any],
        ranges: Ranges,
        vocabulary: Vocabulary,
    ):
        super().__init__()
        self.recipe = recipe
        self.fills = fills
        self.ranges = ranges
        self.vocabulary = vocabulary

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.encode(dataset).matrix().rows

    def encode(self, df: DataFrame, enrich: Step = unchanged) -> FeatureTable:
        """Encode each row independently. Unseen items are ignored and numeric values are not clipped."""
        derived_df = _derive_features(df, enrich, self.recipe, self.fills)
        candidates_df = derived_df.withColumn(
            "indicators", F.concat("indicators", "contenders")
        )
        return self.scale(
            self.vocabulary.restrict(candidates_df, list(self.recipe.keys))
        )

    def scale(self, unscaled_df: DataFrame) -> FeatureTable:
        """Min-max scale the derived numeric features, filling undefined values with 0."""
        numeric_cols = list(self.ranges)
        features_df = unscaled_df.select(
            *_passthrough_columns(unscaled_df, self.recipe), *numeric_cols, "indicators"
        )
        return FeatureTable(
            min_max_scale(features_df, self.ranges).fillna(0.0, numeric_cols),
            numeric_cols,
            self.vocabulary,
        )

    def keep(self, names: Collection[str]) -> FittedRecipe:
        """Return a recipe limited to the given features. Their values are unchanged and encoding needs no join."""
        ranges = {name: bounds for name, bounds in self.ranges.items() if name in names}
        vocabulary = Vocabulary.of(
            self.vocabulary.table.sparkSession, set(names) - set(ranges)
        )
        return FittedRecipe(self.recipe, self.fills, ranges, vocabulary)

    def save_to(self, workspace: Workspace) -> None:
        """Save all the state needed to encode rows without the training data."""
        self.vocabulary.save(workspace)
        workspace.save(
            "fitted",
            {"recipe": asdict(self.recipe), "fills": self.fills, "ranges": self.ranges},
        )

    @classmethod
    def is_saved(cls, workspace: Workspace) -> bool:
        """Return whether `save_to` completed for this workspace."""
        return workspace.has("fitted")

    @classmethod
    def load_from(cls, workspace: Workspace) -> FittedRecipe:
        """Load a fitted recipe written by `save_to`."""
        saved = workspace.load("fitted")
        recipe = Recipe(
            **saved["recipe"]
            | {"lists": [ListFeatures(**spec) for spec in saved["recipe"]["lists"]]}
        )
        return cls(recipe, saved["fills"], saved["ranges"], Vocabulary.load(workspace))

    def write(self) -> MLWriter:
        """Return the Spark ML writer that a fitted pipeline uses to save this stage."""
        return _RecipeWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        """Return the Spark ML reader for this class."""
        return _RecipeReader()


class _RecipeWriter(MLWriter):
    def __init__(self, fitted: FittedRecipe):
        super().__init__()
        self.fitted = fitted

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.fitted, path, self.sparkSession)
        self.fitted.save_to(Workspace(self.sparkSession, path))


class _RecipeReader(MLReader):
    def load(self, path: str) -> FittedRecipe:
        return FittedRecipe.load_from(Workspace(self.sparkSession, path))


def build_unscaled_features(
    df: DataFrame, recipe: Recipe, enrich: Step = unchanged
) -> DataFrame:
    """Return the numeric features after imputation and log transforms but before scaling, for profiling."""
    derived_df = _derive_features(
        df, enrich, recipe, _compute_fill_values(df, enrich, recipe)
    )
    return derived_df.select(*_numeric_feature_names(derived_df, recipe))


def find_invalid_rows(unscaled_df: DataFrame, recipe: Recipe) -> DataFrame:
    """Report the rows of an unscaled table with a malformed list, an invalid date or a null numeric feature."""
    null_features = failed_checks(
        {name: F.isnull(name) for name in _numeric_feature_names(unscaled_df, recipe)}
    )
    problems = F.concat("unreadable", null_features).alias("problems")
    return unscaled_df.select(*recipe.keys, problems).where("size(problems) > 0")


def _compute_fill_values(df: DataFrame, enrich: Step, recipe: Recipe) -> dict[str, Any]:
    mode_cols = [
        *recipe.categories,
        *[spec.column for spec in recipe.lists],
        *filter(None, [recipe.date]),
    ]
    means, modes = run_concurrently(
        df.sparkSession,
        lambda: column_means(enrich(df), recipe.measures),
        lambda: column_modes(df, mode_cols),
    )
    return means | modes | dict.fromkeys(recipe.nullable_categories, "null")


def _derive_features(
    df: DataFrame,
    enrich: Step,
    recipe: Recipe,
    fills: dict[str, Any],
    null_counter: NullCounter | None = None,
) -> DataFrame:
    """Derive unscaled numeric features, `indicators`, top-N candidates (`contenders`) and parse errors (`unreadable`)."""
    means = {name: fills[name] for name in recipe.measures}
    null_counter = null_counter or NullCounter([])
    string_fills = {name: value for name, value in fills.items() if name not in means}
    parsed_df = extract_list_items(
        fill_nulls(
            ensure_parallelism(null_counter.mark(df), recipe.keys), string_fills
        ),
        recipe.lists,
    )
    parse_failures = {spec.column: F.isnull(spec.column) for spec in recipe.lists}
    if recipe.date:
        parse_date = (
            mixed_date if recipe.date_features == "mixed_calendar" else month_first_date
        )
        parsed_df = parsed_df.withColumn("_date", parse_date(recipe.date))
        parse_failures[recipe.date] = F.isnull("_date")
    derived_exprs = _numeric_feature_exprs(recipe)
    list_indicators = indicator_names(
        [spec.column for spec in recipe.lists if spec.top is None]
    )
    array_exprs = {
        "indicators": F.array_union(
            F.array_compact(F.array(*_category_level_exprs(recipe))), list_indicators
        ),
        "contenders": indicator_names(
            [spec.column for spec in recipe.lists if spec.top]
        ),
        "unreadable": failed_checks(parse_failures),
    }
    enriched_df = fill_nulls(
        finite_or_null(
            null_counter.mark(
                enrich(parsed_df.withColumns(derived_exprs | array_exprs))
            ),
            recipe.measures,
        ),
        means,
    )
    numeric_exprs = [
        TRANSFORMS[recipe.logs.get(name, "identity")](name).cast("double").alias(name)
        for name in (*means, *derived_exprs)
    ]
    return null_counter.observe(
        enriched_df, *_passthrough_columns(df, recipe), *numeric_exprs, *array_exprs
    )


def _numeric_feature_exprs(recipe: Recipe) -> dict[str, Column]:
    exprs = {
        spec.count_as: F.zeroifnull(F.array_size(spec.column))
        for spec in recipe.lists
        if spec.count_as
    }
    if recipe.date and recipe.date_features == "parts":
        exprs |= extract_date_parts("_date", recipe.date)
    word_metric = printed_word_length if recipe.printed_words else word_count
    for name in recipe.texts:
        exprs |= {f"len_{name}": char_count(name), f"words_{name}": word_metric(name)}
    return exprs


def _category_level_exprs(recipe: Recipe) -> list[Column]:
    levels = [
        indicator_name(name, name)
        for name in (*recipe.categories, *recipe.nullable_categories)
    ]
    levels += [indicator_name(name, presence(name)) for name in recipe.flags]
    if recipe.date and recipe.date_features != "parts":
        raw_year = F.when(F.isnotnull("_date"), extract_raw_year(recipe.date))
        year = (
            raw_year
            if recipe.date_features == "calendar"
            else F.year("_date").cast("string")
        )
        levels.append(indicator_name(f"{recipe.calendar_prefix}_year", year))
        levels.append(
            indicator_name(
                f"{recipe.calendar_prefix}_month", F.month("_date").cast("string")
            )
        )
    return levels


def _passthrough_columns(df: DataFrame, recipe: Recipe) -> list[str]:
    return [*recipe.keys, *[name for name in df.columns if name == recipe.label]]


def _numeric_feature_names(unscaled_df: DataFrame, recipe: Recipe) -> list[str]:
    excluded_cols = {
        *recipe.keys,
        recipe.label,
        "indicators",
        "contenders",
        "unreadable",
    }
    return [name for name in unscaled_df.columns if name not in excluded_cols]
