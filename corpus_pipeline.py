"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's full output and is materialized as Parquet, so losing an
executor recomputes at most part of one stage. All stages but the last preserve their input columns.
The second stage also drops rows with a null ``doc_id`` and deduplicates on ``doc_id``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, size, struct, when

from clickmill.llm.decontamination import decontaminate
from clickmill.llm.jaccard import drop_near_duplicates
from clickmill.llm.language import fit_language_model
from clickmill.llm.lines import deduplicate_lines
from clickmill.llm.packing import pack_documents
from clickmill.llm.queries import read_corpus_table, resolve_tokenizer_file
from clickmill.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on ``lang`` and drop the documents it rejects, such as null texts.

    The result is empty if no labeled document contains a letter, as no language can be learned.
    """
    return docs.where(~fit_language_model(docs).identify("text")["rejected"])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents that become blank as a result.

    If an ``n_chars`` column exists, it is recomputed for modified documents.
    """
    metadata = struct("*").dropFields("text").alias("others")
    deduped_df = deduplicate_lines(docs.select("doc_id", "text", metadata))
    is_modified = size("removed_lines") > 0
    columns = {name: col("others")[name] for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(is_modified, length).otherwise(columns["n_chars"])
    filtered_df = deduped_df.where(~is_modified | col("text").rlike(r"(?U)\S"))
    return filtered_df.select(*(column.alias(name) for name, column in columns.items()))


def drop_similar_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (0.8 Jaccard on five-word shingles)."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an exact or fuzzy match of an item in the ``benchmark`` table."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token IDs and positions in packed 4096-token sequences."""
    return pack_documents(docs, resolve_tokenizer_file()).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_similar_documents),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
