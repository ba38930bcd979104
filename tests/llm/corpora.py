"""Small test corpora. All texts, labels and addresses are synthetic."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.runtime import create_local_dataframe

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "int64", "embedding": pa.list_(pa.float32())},
    "conversations": {
        "conv_id": "int64",
        "turn": "int64",
        "role": "string",
        "text": "string",
    },
    "benchmark": {"item_id": "int64", "text": "string"},
}
# Names that collide with the operators' output and intermediate columns, plus some that need quoting.
CONFLICTING_COLUMNS = [
    *"row key found place added score Size copies rate draw digest buckets n_links class_id n_words".split(),
    *"position offset first count threshold host wrapper shard block fingerprint language".split(),
    "a.b",
    "with space",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ONE",
    " é ß\x0b中文\x1c😀 \r\n",
    "x" * 5000,
    "nul\x00 nul",
]

_SYLLABLES = "ka lo mi ne su ra ti vo ber dan fel gor hun jes pré".split()
_VOCABULARY = [
    a + b + c for c in ("", *_SYLLABLES) for a in _SYLLABLES for b in _SYLLABLES
]
_FREQUENCIES = [1 / rank for rank in range(1, len(_VOCABULARY) + 1)]


def prose(rng: random.Random, n_words: int) -> str:
    return " ".join(rng.choices(_VOCABULARY, _FREQUENCIES, k=n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def junk(rng: random.Random, n_words: int) -> str:
    words = prose(rng, n_words).split()
    return rng.choice(
        [
            "!! ".join(words).upper(),
            " ".join(word + rng.choice(["$$$", "###"]) for word in words),
        ]
    )


def generate_chat_turns(rng: random.Random, conv_ids) -> list[tuple]:
    """Generate low-cardinality (id, turn, role, text) rows to produce shared prefixes and tied or duplicate turns."""
    turns = [None, -1, 0, 1, 2, 10]
    roles = [None, "user", "user"]
    texts = [None, "", "two words", " é\x0b中文 x"]
    return [
        (key, *map(rng.choice, (turns, roles, texts)))
        for key in conv_ids
        for _ in range(rng.randint(1, 5))
    ]


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def with_edge_case_rows(texts: list[str | None]) -> list[tuple]:
    """Assign ids to `texts` and the edge-case texts, then add a duplicate row, a duplicate id and two null ids."""
    rows = list(enumerate(texts + EDGE_CASE_TEXTS))
    return [
        *rows,
        rows[0],
        (1, "another text under the same id"),
        (None, texts[2]),
        (None, None),
    ]


def documents(spark, rows: list[tuple]) -> DataFrame:
    return create_local_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def assert_extra_columns_preserved(result: DataFrame, *replaced_columns: str) -> None:
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    row = result.first()
    assert {
        row[name]
        for name in CONFLICTING_COLUMNS
        if name.lower() not in replaced_columns
    } == {"extra"}


def write_corpus(output_dir: Path, **tables: list[dict]) -> str:
    """Write all corpus tables as Parquet; tables that are not provided are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, fields in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), pa.schema(fields)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
