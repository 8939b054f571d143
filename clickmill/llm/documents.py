"""Shared helpers that prepare input and attach results for operators that compare documents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct, to_json

from clickmill.operators.joins import MAX_BROADCAST_ROWS


def deduplicate_by_id(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Return one row per non-null id, keeping the row whose text sorts last.

    Text is shuffled only if an initial check on the ids alone finds duplicates.
    """
    docs_with_id = docs.where(col(id_column).isNotNull())
    if (
        docs_with_id.select(id_column)
        .groupBy(id_column)
        .count()
        .where("count > 1")
        .isEmpty()
    ):
        return docs_with_id
    rows = docs_with_id.select(struct("*").alias("row"))
    max_row = max_by("row", struct("row.text", to_json("row")))
    return rows.groupBy(col("row")[id_column]).agg(max_row.alias("row")).select("row.*")


def select_id_and_text(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Select only the id and ``text`` to avoid name collisions with intermediate columns."""
    return docs.select(col(id_column).cast("long"), col("text").cast("string"))


def with_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join ``results`` on ``doc_id``, replacing any existing columns with the same names."""
    result_columns = [name for name in results.columns if name != "doc_id"]
    return docs.drop(*result_columns).join(results, "doc_id", "left")


def filter_by_id(docs: DataFrame, id_table: DataFrame, keep: bool) -> DataFrame:
    """Keep or drop the documents listed in ``id_table``, which should be materialized.

    Small id sets are broadcast to avoid shuffling the text.
    """
    ids = id_table.select("doc_id")
    join_strategy = "broadcast" if ids.count() <= MAX_BROADCAST_ROWS else "shuffle_hash"
    return docs.join(
        ids.hint(join_strategy), "doc_id", "left_semi" if keep else "left_anti"
    )
