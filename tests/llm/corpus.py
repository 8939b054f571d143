"""Helpers for building synthetic texts and small document DataFrames."""

import re
from collections.abc import Iterable, Mapping
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "block count digest end group ids item key label length line member ngram offset others place"
    " row running size slice start tokens words"
).split()


class TextGenerator:
    """Seeded generator of synthetic text, with words built from the given syllables."""

    def __init__(
        self, seed: int = 0, syllables: str = "ba de ki lo mu na pe ri so tu vé zö"
    ):
        self.random = Random(seed)
        self._syllables = syllables.split()

    def words(self, count: int) -> list[str]:
        rng = self.random
        return [
            "".join(rng.choices(self._syllables, k=rng.randint(2, 4)))
            for _ in range(count)
        ]

    def text(self, num_words: int) -> str:
        return " ".join(self.words(num_words))

    def edited(self, text: str, num_edits: int) -> str:
        """Return the text after ``num_edits`` random word replacements, insertions or deletions."""
        words = text.split(" ")
        for _ in range(num_edits):
            index = self.random.randrange(len(words))
            num_deleted, num_inserted = self.random.choice([(1, 1), (0, 1), (1, 0)])
            words[index : index + num_deleted] = self.words(num_inserted)
        return " ".join(words)

    def every_nth_replaced(self, text: str, n: int) -> str:
        words = text.split(" ")
        words[n - 1 :: n] = [f"x{word}" for word in self.words(len(words) // n)]
        return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None] | Mapping) -> DataFrame:
    """Build a three-partition DataFrame of texts, with IDs from mapping keys or numbered from 0."""
    rows = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return make_df(spark, "doc_id long, text string", rows).repartition(3, "doc_id")


def make_edge_case_documents(spark: SparkSession, text: str) -> DataFrame:
    """Build documents with missing text, duplicate and null IDs, and conflicting column names.

    IDs 1 to 3 have null, empty and blank text. ``text`` appears under IDs 4, 4, 5 and null, and
    ID 5 also has an empty text, which sorts lower. Each column in ``CONFLICTING_COLUMNS``
    contains its own name.
    """
    rows = [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (5, ""),
        *((doc_id, text) for doc_id in (4, 4, 5, None)),
    ]
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMNS}
    return make_df(spark, "doc_id long, text string", rows).withColumns(extra_columns)


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
