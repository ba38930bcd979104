"""Queries that run the text operators on full tables with production settings.

Each query takes a SparkSession and a directory containing the Parquet tables `documents`, `labels`, `pages`,
`embeddings`, `conversations` or `benchmark`, and returns a report with one row per document, page,
chunk, prefix or match.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.llm.cluster import ScratchDir
from reelcast.llm.columns import text_or_empty
from reelcast.llm.html_extraction import extract_main_text
from reelcast.llm.language_model import fit_language_model
from reelcast.llm.lexical_search import build_lexical_index
from reelcast.llm.minhash import jaccard_classes
from reelcast.llm.mixing import plan_mix
from reelcast.llm.neighbours import build_index
from reelcast.llm.packing import pack
from reelcast.llm.prefix_trie import build_prefix_trie
from reelcast.llm.quality import fit_quality
from reelcast.llm.repeats import remove_repeats
from reelcast.llm.simhash import fingerprint, cluster_by_hamming_distance
from reelcast.llm.tokenizing import tokenize_documents
from reelcast.llm.toxicity import fit_toxicity, flag_toxic, tune_language_thresholds
from reelcast.llm.warc_reading import read_warc, resolve_revisits
from reelcast.llm.warc_writing import PAGE_ID_FIELD, payload_digest, write_warc

REPEAT_WINDOW = 35
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 1
TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.5


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<table_name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. False for null ids."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(False)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a Kneser-Ney trigram model trained on 90% of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", in_fold(10, 0).alias("held_out")
    )
    model = fit_language_model(docs.where("not held_out"), order=3)
    scored = model.score(docs).withColumn(
        "train_tokens", F.lit(model.n_tokens).cast("long")
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages, and report each document's removed word count and remaining text digest."""
    cleaned = remove_repeats(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        REPEAT_WINDOW,
    )
    normalized_text = F.trim(
        F.regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    texts = extract_main_text(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into sequences of 4096 tokens."""
    return packing_report(read_corpus_table(spark, data_dir, "documents"))


def packing_report(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Report each chunk's packed position and token id checksum. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokenize_documents(docs, tokenizer_path, SEQUENCE_LENGTH, EOS_TOKEN_ID)
    return pack(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources, cycling through the weights 5, 2, 1, and report the word count sampled from each document."""
    mix_plan = plan_mix(read_corpus_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained on three quarters of the labels.

    `predicted` uses a global threshold, and `flagged` uses a per-language threshold.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(4, 2)
    train_labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out)
    scored = ScratchDir(spark, "toxicity").store(
        fit_toxicity(docs, train_labels).score(docs).select("doc_id", "lang", "score")
    )
    flagged = flag_toxic(
        scored,
        tune_language_thresholds(scored, train_labels, TOXICITY_THRESHOLD),
        TOXICITY_THRESHOLD,
    )
    return flagged.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        _predicted_label(TOXICITY_THRESHOLD),
        "threshold",
        "flagged",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality with a model trained on two thirds of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(3, 1)
    scored = fit_quality(
        docs, read_corpus_table(spark, data_dir, "labels").where(~is_held_out)
    ).score(docs)
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        _predicted_label(QUALITY_THRESHOLD),
        "margin",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each vector whose id is divisible by 50, and report the index's recall.

    `index_recall` is the fraction of true neighbours returned, measured on a bounded sample of these queries.
    """
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    index = build_index(vectors)
    queries = vectors.where("vec_id % 50 = 0")
    neighbours = ScratchDir(spark, "neighbours").store(index.search(queries, k=5))
    return neighbours.withColumn(
        "index_recall",
        F.lit(index.measure_recall(queries, 5, neighbours)).cast("double"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and link count, using 5-word shingles and a 0.8 Jaccard threshold."""
    return jaccard_classes(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "n_links"
    )


def near_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint, cluster and links, using a maximum Hamming distance of 16."""
    fingerprints = fingerprint(read_corpus_table(spark, data_dir, "documents"))
    return cluster_by_hamming_distance(fingerprints.select("doc_id", "fingerprint"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and summarize each page's record.

    Revisit records report the payload of the response they refer to.
    """
    scratch = ScratchDir(spark, "archives")
    write_warc(read_corpus_table(spark, data_dir, "pages"), f"{scratch.root}/pages")
    records = read_warc(spark, f"{scratch.root}/pages").where(
        "record_type != 'warcinfo'"
    )
    record_summaries = records.select(
        "record_id",
        "record_type",
        "refers_to",
        F.col("headers")[PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        payload_digest("payload").alias("payload_digest"),
    )
    resolved = resolve_revisits(
        scratch.store(record_summaries), "page_id", "payload_bytes", "payload_digest"
    )
    original_page_id = F.when(
        F.col("record_type") == "revisit", F.col("original.page_id")
    ).alias("refers_to")
    return resolved.select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        original_page_id,
    )


def shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every distinct conversation prefix, with its conversation count and the words saved by sharing it."""
    return build_prefix_trie(read_corpus_table(spark, data_dir, "conversations"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, ranked by lexical search."""
    items = read_corpus_table(spark, data_dir, "benchmark").select(
        F.col("item_id").alias("query_id"), "text"
    )
    index = build_lexical_index(read_corpus_table(spark, data_dir, "documents"))
    return index.search(items, k=10).withColumnRenamed("query_id", "item_id")


def _predicted_label(threshold: float) -> Column:
    return (F.col("score") >= threshold).cast("int").alias("predicted")
