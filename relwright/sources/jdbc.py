"""Moving tables between a Spark store and a relational database over JDBC.

Reads are split on a numeric key so each task fetches one key range; writes are
batched. Connection settings are passed in, never read from the environment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_partitioned(spark: SparkSession, url: str, table: str, key: str, lower: int, upper: int,
                     partitions: int, properties: dict | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def write_table(df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 10000,
                properties: dict | None = None) -> None:
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode=mode, properties=props)


def transfer(tables: dict[str, DataFrame], url: str, mode: str = "append", properties: dict | None = None) -> None:
    """Copy each named frame into the warehouse database (``mode`` as for ``write.jdbc``)."""
    for name, df in tables.items():
        write_table(df, url, name, mode, properties=properties)
