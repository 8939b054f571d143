"""Tables in external data stores, accessed through Spark connectors."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class ExternalTable:
    """An external table defined by a connector format and options, such as keyspace and table.

    Writes are at-least-once, so the store should upsert by primary key.
    ``columns`` maps internal column names to external ones where they differ.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        df = spark.read.format(self.format).options(**self.options).load()
        return df.withColumnsRenamed(
            {external: name for name, external in self.columns.items()}
        )

    def write(self, df: DataFrame) -> None:
        writer = df.withColumnsRenamed(dict(self.columns)).write.mode("append")
        writer.format(self.format).options(**self.options).save()
