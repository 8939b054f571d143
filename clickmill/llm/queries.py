"""Predefined queries over a directory with the ``documents``, ``labels`` and ``benchmark`` tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    get,
    sha2,
    size,
    transform,
    zeroifnull,
)

from clickmill.llm.decontamination import flag_leaks
from clickmill.llm.jaccard import similar_documents
from clickmill.llm.language import fit_language_model
from clickmill.llm.lines import deduplicate_lines
from clickmill.llm.packing import place_pieces, tokenize_into_pieces
from clickmill.llm.quality import fit_quality_model
from clickmill.llm.secret_scan import LEARNED, scan_secrets
from clickmill.llm.toxicity import fit_toxicity_model
from clickmill.storage import join

TOKENIZER = "word_bpe_49k.json"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(join(data_dir, f"{name}.parquet"))


def resolve_tokenizer_file(tokenizer_dir: str | None = None) -> Path:
    """Return the packing tokenizer's path in ``tokenizer_dir``, which defaults to $TOKENIZER_DIR."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, with the score and span of the best match."""
    items = read_corpus_table(spark, data_dir, "benchmark")
    best_match = get("leaks", 0)
    return flag_leaks(read_corpus_table(spark, data_dir), items).select(
        "doc_id",
        "contaminated",
        size("leaks").alias("n_items"),
        zeroifnull(best_match["score"]).alias("score"),
        *(best_match[name].alias(name) for name in ("item_id", "start", "end")),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` third from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(1, of=3)
    prediction = fit_language_model(docs.where(~held_out)).identify("text")
    return (
        docs.select("doc_id", held_out.alias("held_out"), prediction.alias("answer"))
        .select("doc_id", "held_out", "answer.*")
        .withColumnRenamed("language", "lang_pred")
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the ``held_out`` fifth from training."""
    docs = read_corpus_table(spark, data_dir)
    model = fit_toxicity_model(docs, _read_training_labels(spark, data_dir, "toxic"))
    return _classify(docs, model.score("text")["score"], threshold=0.5)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    return similar_documents(
        read_corpus_table(spark, data_dir), words=4, threshold=0.85
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts, a digest of its pattern matches, and all spans."""

    def serialize_spans(spans: Column | str) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        spans = F.filter("spans", lambda span: span["kind"] == kind)
        return size(spans).cast("long").alias(f"n_{kind}")

    pattern_spans = F.filter("spans", lambda span: span["kind"] != LEARNED)
    return scan_secrets(read_corpus_table(spark, data_dir), whole_matches=True).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
        count_spans(LEARNED),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's position in the 4096-token sequences and a checksum of its token IDs."""
    pieces = tokenize_into_pieces(
        read_corpus_table(spark, data_dir), resolve_tokenizer_file(tokenizer_dir)
    )
    return place_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without lines that have an earlier near-duplicate in the corpus."""
    deduplicated = deduplicate_lines(read_corpus_table(spark, data_dir))
    return deduplicated.select(
        "doc_id", "text", size("removed_lines").alias("n_removed_lines")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, excluding the ``held_out`` fifth from training."""
    docs = read_corpus_table(spark, data_dir)
    model = fit_quality_model(docs, _read_training_labels(spark, data_dir, "quality"))
    return _classify(docs, model.score("text"), threshold=0.3)


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels").where(~_in_fold(0, of=5))
    return labels.select("doc_id", col(label_column).alias("label"))


def _classify(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
