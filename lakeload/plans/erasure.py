"""Erasing customers' personal data from the warehouse.

Values go from the current bronze tables, from the logs of earlier changes and from older stored
versions. Ids and times stay, so orders keep their customer and place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.plans.bronze import BRONZE, changes_table
from lakeload.sources.storage import Warehouse

# The columns that hold personal data, by bronze table.
PERSONAL_COLUMNS: dict[str, tuple[str, ...]] = {
    "users": ("email", "password_hash", "phone_number"),
    "user_addresses": ("province", "city", "postal_code", "full_address"),
}


def _blanked(df: DataFrame, users: DataFrame, columns: Sequence[str]) -> DataFrame:
    chosen = users.select(F.col("user_id").alias("__user")).distinct()
    marked = df.join(chosen, F.col("user_id") == F.col("__user"), "left")
    return marked.withColumns({c: F.when(F.col("__user").isNull(), F.col(c)) for c in columns}).select(*df.columns)


def _holds_values(df: DataFrame, users: DataFrame, columns: Sequence[str]) -> bool:
    filled = F.coalesce(*[F.col(c).cast("string") for c in columns]).isNotNull()
    return not df.where(filled).join(users.select("user_id"), "user_id", "left_semi").isEmpty()


def erase_users(warehouse: Warehouse, users: DataFrame, run_at) -> list[str]:
    """Blank the personal data of ``users`` (``user_id``) in every stored version and change log of users and addresses.

    A table is rewritten only where it still holds such values, so erasing again changes nothing. Folders that
    earlier runs wrote are never deleted here: those that may still hold erased values are returned, for whoever
    runs the warehouse to delete."""
    left = []
    for table, columns in PERSONAL_COLUMNS.items():
        current = warehouse.read(BRONZE, table)
        # Rows merged in since may only hide values that the last whole version still holds.
        if _holds_values(current, users, columns) or warehouse.rows_since_whole(BRONZE, table)[2]:
            warehouse.write(_blanked(current, users, columns), BRONZE, table, run_at)
            # No change time moved: later history runs have nothing to compare.
            warehouse.append(current.limit(0), BRONZE, changes_table(table), run_at)
        left += warehouse.forget_versions(BRONZE, table)
        log = changes_table(table)
        for stamp in warehouse.stamps(BRONZE, log):
            part = warehouse.read_stamp(BRONZE, log, stamp)
            if _holds_values(part, users, columns):
                left += warehouse.rewrite_part(_blanked(part, users, columns), BRONZE, log, stamp)
    return left
