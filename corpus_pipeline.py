"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last preserves the columns of `documents`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.llm.cluster import ScratchDir
from reelcast.llm.minhash import drop_near_duplicates
from reelcast.llm.mixing import mix_sources
from reelcast.llm.packing import pack
from reelcast.llm.quality import fit_quality
from reelcast.llm.queries import (
    EOS_TOKEN_ID,
    QUALITY_THRESHOLD,
    REPEAT_WINDOW,
    SEQUENCE_LENGTH,
    SOURCE_WEIGHTS,
    TOKENIZER_FILE,
    read_corpus_table,
)
from reelcast.llm.repeats import remove_repeats
from reelcast.llm.tokenizing import tokenize_documents


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on `labels`. If there are no labels, keep all documents.

    Texts are scored without truncation. Null or empty texts score like a typical labelled text.
    """
    model = fit_quality(docs, read_corpus_table(spark, sf_dir, "labels"))
    scored_df = model.score(docs.select(F.struct("*").alias("row"), "text"))
    return scored_df.where(F.col("score") >= QUALITY_THRESHOLD).select("row.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Empty and null texts form one cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all duplicated 35-word passages and update `n_chars`. Drop documents whose words are all removed.

    Texts are searched without truncation. Null, empty and shorter texts are left unchanged.
    """
    cleaned_df = remove_repeats(
        docs.select(F.struct("*").dropFields("text").alias("row"), "text"),
        REPEAT_WINDOW,
    )
    retained_df = cleaned_df.where("n_removed = 0 or n_removed < n_words")
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
            F.col("row.n_chars")
        )
        retained_df = retained_df.withColumn(
            "row", F.col("row").withField("n_chars", n_chars)
        )
    return retained_df.select(
        [
            F.col("text") if name == "text" else F.col("row")[name].alias(name)
            for name in docs.columns
        ]
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample documents to source weights that cycle through 5, 2, 1. Copies keep their id.

    Texts are never truncated. Null and empty texts have zero weight and are sampled at their source's
    rate. A null source is treated as a separate source.
    """
    return mix_sources(docs, SOURCE_WEIGHTS)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including upsampled copies, and pack the chunks into 4096-token sequences.

    Each chunk keeps its token `ids`, so `assemble_sequences` needs no other input. A null or empty
    text yields only the EOS token, and a text longer than one sequence is split into chunks.
    """
    chunks_df = tokenize_documents(
        docs,
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        SEQUENCE_LENGTH,
        EOS_TOKEN_ID,
    )
    return pack(chunks_df.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_LENGTH)


STAGES = [
    ("quality_filter", keep_good_documents),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output as Parquet in the shared scratch directory."""
    scratch = ScratchDir(spark, "pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        output_df = scratch.store(stage(spark, docs, sf_dir))
        scratch.discard(docs)
        docs = output_df
    return docs
