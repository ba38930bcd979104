"""Main-text extraction from web pages using per-host wrapper induction.

A wrapper records which texts belong to the site template, which parts are repeated or optional, and
how much variable text each element holds across the site. `find_article_blocks` uses it to locate the article.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial, reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcast.llm.articles import find_article_blocks
from reelcast.llm.cluster import ScratchDir
from reelcast.llm.columns import flatten_row_struct, text_or_empty
from reelcast.llm.html_tokens import parse_page
from reelcast.llm.wrappers import Pattern
from reelcast.operators.joins import lookup
from reelcast.runtime import ship_package_to_workers

MERGE_BUCKETS = 64

_PARTIAL_WRAPPER_SCHEMA = "host string, lane long, shape long, wrapper string"


def extract_host(url: Column | str) -> Column:
    """Extract the lowercase host name from a URL, or an empty string if there is none."""
    return F.coalesce(
        F.lower(
            F.regexp_extract(url, r"^\s*(?:[^/:]*:)?(?://)?(?:[^/@]*@)?([^/:?#]*)", 1)
        ),
        F.lit(""),
    )


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one `wrapper` (see `Pattern.from_json`) per `host`, generalised over all its pages.

    Pages are never shuffled: each task pre-aggregates pages with the same structure. The partial
    patterns are merged within several buckets (`lane`) per host, then across buckets. The merge order
    is deterministic, so the result does not depend on partitioning.
    """
    ship_package_to_workers(pages.sparkSession)
    partials = pages.select(
        extract_host("url").alias("host"), text_or_empty("html").alias("html")
    )
    partials = partials.mapInArrow(_merge_equal_shapes, _PARTIAL_WRAPPER_SCHEMA)
    for _ in range(2):
        sorted_partials = partials.repartition("host", "lane").sortWithinPartitions(
            "host", "lane", "shape"
        )
        partials = sorted_partials.mapInArrow(_merge_buckets, _PARTIAL_WRAPPER_SCHEMA)
    return partials.select("host", "wrapper")


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add a `text` column with each page's article blocks in document order, separated by blank lines.

    `pages` must have `url` and `html` columns. If `wrappers` is omitted, it is inferred from `pages`.
    Pages or sections not covered by a wrapper are evaluated on their own. Pages without a URL are
    treated as one host. Null HTML or a page without an article yields an empty string.

    There is no limit on page length or nesting depth, and ties between candidate articles go to the
    first. Duplicate rows are preserved, empty input yields no rows, and an existing `text` column is replaced.
    """
    ship_package_to_workers(pages.sparkSession)
    if wrappers is None:
        wrappers = ScratchDir(pages.sparkSession, "wrappers").store(
            infer_wrappers(pages)
        )

    @F.arrow_udf("string")
    def extract_texts(sources: pa.Array, host_wrappers: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_page_text(source.as_py(), wrapper.as_py())
                for source, wrapper in zip(sources, host_wrappers)
            ],
            pa.string(),
        )

    keyed_df = pages.select(
        F.struct("*").alias("row"), extract_host("url").alias("host")
    )
    joined_df = lookup(
        keyed_df,
        wrappers.select("host", "wrapper"),
        ["host"],
        spread_by=["row.url", "row.html"],
    )
    return flatten_row_struct(
        joined_df.select(
            "row", extract_texts(text_or_empty("row.html"), "wrapper").alias("text")
        )
    )


def extract_page_text(source: str, wrapper: str | None) -> str:
    """Extract the article text from one page, using its host's wrapper if available."""
    tree, blocks = parse_page(source)
    page = Pattern.of_page(tree, blocks)
    return "\n\n".join(
        blocks[i]
        for i in find_article_blocks(page, _parse_wrapper(wrapper) if wrapper else page)
    )


@lru_cache(256)
def _parse_wrapper(wrapper: str) -> Pattern:
    return Pattern.from_json(wrapper)


def _merge_equal_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        merged: dict[tuple[str, int], Pattern] = {}
        for host, source in zip(batch["host"].to_pylist(), batch["html"]):
            page = Pattern.of_page(*parse_page(source.as_py()))
            key = host, xxhash.xxh3_64_intdigest(page.expression().encode()) >> 1
            merged[key] = (
                merged[key].absorb(page, vote=False) if key in merged else page
            )
        yield from _to_record_batches(
            (host, shape % MERGE_BUCKETS, shape, page)
            for (host, shape), page in merged.items()
        )


def _merge_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each bucket's patterns, identical shapes first. Results go to bucket 0, ordered by source bucket."""

    def merge_patterns(rows: Iterable[tuple]) -> Pattern:
        by_shape = (
            (Pattern.from_json(row[3]) for row in group)
            for _, group in groupby(rows, itemgetter(2))
        )
        return reduce(
            Pattern.absorb,
            (reduce(partial(Pattern.absorb, vote=False), group) for group in by_shape),
        )

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    yield from _to_record_batches(
        (host, 0, bucket, merge_patterns(group))
        for (host, bucket), group in groupby(rows, itemgetter(0, 1))
    )


def _to_record_batches(
    partials: Iterator[tuple[str, int, int, Pattern]],
) -> Iterator[pa.RecordBatch]:
    while rows := [
        (*keys, pattern.to_json()) for *keys, pattern in islice(partials, 1000)
    ]:
        yield pa.record_batch(
            list(map(list, zip(*rows))), names=["host", "lane", "shape", "wrapper"]
        )
