"""Text features: lengths, presence indicators, tokens and n-grams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_TOKEN = r"[\p{L}\p{N}_]+"


def presence(value: Column | str) -> Column:
    """Return the string 'null' or 'not null', for columns where only the presence of a value matters."""
    return F.when(F.isnull(value), "null").otherwise("not null")


def indicator_name(column: str, value: Column | str) -> Column:
    """Return the feature name `column=value`, or null if the value is null."""
    return F.concat(F.lit(f"{column}="), value)


def indicator_names(list_columns: Sequence[str]) -> Column:
    """Return the `indicator_name` of every non-null element in the given array columns, skipping null arrays."""

    def to_indicator_names(column: str) -> Column:
        return F.transform(column, lambda item: indicator_name(column, item))

    name_arrays = F.array(*map(to_indicator_names, list_columns)).cast(
        "array<array<string>>"
    )
    return F.array_compact(F.flatten(F.array_compact(name_arrays)))


def char_count(text: Column | str) -> Column:
    """Count Unicode code points. Return 0 for null."""
    return F.coalesce(F.length(text), F.lit(0))


def word_count(text: Column | str) -> Column:
    """Count space-delimited tokens, including empty ones. Return 0 for null or empty text."""
    return F.when(F.octet_length(text) > 0, _count_spaces(text) + 1).otherwise(0)


def printed_word_length(text: Column | str) -> Column:
    """Return the length of the words formatted as a quoted list, such as `['a', 'b']`.

    The result grows with the word count and is at least 4, so its logarithm is always defined.
    """
    return F.coalesce(F.length(text) + _count_spaces(text) * 3, F.lit(0)) + 4


def tokenize(text: Column | str) -> Column:
    """Split text into lowercase tokens of Unicode letters, numbers and underscores."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(_TOKEN), 0)


def unigrams_and_bigrams(tokens: Column | str) -> Column:
    """Return an array of the tokens followed by their space-joined bigrams."""
    next_tokens = F.slice(tokens, 2, F.size(tokens))
    bigrams = F.zip_with(
        tokens, next_tokens, lambda first, second: F.concat(first, F.lit(" "), second)
    )
    return F.concat(tokens, F.array_compact(bigrams))


def _count_spaces(text: Column | str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))
