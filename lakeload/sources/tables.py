"""The shop's source tables as DataFrames.

Sources are parquet exports, one file or folder per table, under one folder. Two tables carry a
prefix in the export (``shop_users``, ``shop_orders``); inside the library every table goes by its
source name (``users``, ``orders``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Source name -> name of the exported table file.
SOURCE_FILE_NAMES: dict[str, str] = {
    "users": "shop_users",
    "user_addresses": "user_addresses",
    "brands": "brands",
    "categories": "categories",
    "products": "products",
    "orders": "shop_orders",
    "order_items": "order_items",
    "payments": "payments",
    "shipping": "shipping",
    "order_changes": "order_changes",
}


class SourceTables:
    """Reads exported source tables from a folder: ``<folder>/<file name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{SOURCE_FILE_NAMES.get(name, name)}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def feed_path(self, name: str) -> str:
        """A path a file stream can watch for this table.

        A stream source needs a folder or a glob; a single exported file is wrapped in a
        one-alternative glob (``{name.parquet}``) that matches exactly that file.
        """
        file_name = f"{SOURCE_FILE_NAMES.get(name, name)}.parquet"
        return f"{self.folder}/{{{file_name}}}"
