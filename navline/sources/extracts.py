"""Typed reads of the raw extracts.

Every read uses the declared schema of its table: Parquet columns are matched by
name, CSV headers are checked against the declared names, and nothing is inferred.
Reads are lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from navline.sources.schemas import CONTRACTS, RAW_TABLES, TableContract


def read_extract(spark: SparkSession, path: str, contract: TableContract, fmt: str = "parquet") -> DataFrame:
    """Read one extract with its declared schema.

    ``fmt`` is ``parquet`` or ``csv``.  CSV extracts are UTF-8 with one header row
    and ``"`` quoting (doubled quotes inside a field); empty fields become NULL.
    """
    reader = spark.read.schema(contract.schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        return (
            reader.option("header", True)
            .option("enforceSchema", False)
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", True)
            .option("encoding", "UTF-8")
            .option("mode", "FAILFAST")
            .csv(path)
        )
    raise ValueError(f"unsupported extract format: {fmt}")


def extract_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(folder, f"{name}.{fmt}")


def extract_format(spark: SparkSession, folder: str, name: str) -> str:
    """``parquet`` when ``<name>.parquet`` exists in ``folder``, else ``csv`` when ``<name>.csv`` does."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for fmt in ("parquet", "csv"):
        path = jvm.org.apache.hadoop.fs.Path(extract_path(folder, name, fmt))
        if path.getFileSystem(conf).exists(path):
            return fmt
    return "parquet"


class RawTables:
    """The ten raw tables of one landing folder, read lazily by name.

    ``raw.cashflows`` or ``raw["cashflows"]`` gives a typed DataFrame.  With
    ``fmt="auto"`` each table is read from ``<name>.parquet`` or, failing that,
    ``<name>.csv``.
    """

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "auto"):
        self.spark = spark
        self.folder = folder
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            contract = CONTRACTS[name]
            fmt = extract_format(self.spark, self.folder, name) if self.fmt == "auto" else self.fmt
            self._cache[name] = read_extract(self.spark, extract_path(self.folder, name, fmt), contract, fmt)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in CONTRACTS:
            return self[name]
        raise AttributeError(name)

    def all(self) -> dict[str, DataFrame]:
        return {t.name: self[t.name] for t in RAW_TABLES}
