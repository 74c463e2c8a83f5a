"""A copy of the shop's tables without personal data, safe to share for tests."""

from __future__ import annotations

import hashlib
import hmac
import secrets
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.text import clean_email, phone_digits
from lakeload.jobs.bronze import FIRST_LOAD
from lakeload.jobs.common import source_frames
from lakeload.sources.storage import Warehouse

PHONE_DIGITS = 24


def pseudonym(secret: str, kind: str):
    """A column function that replaces texts by numbers: equal texts by equal ones, and nobody without ``secret`` can
    tell which text a number stands for, not even by trying likely ones.

    The secret travels to the tasks within the function, so it stands in no query plan or event log."""
    key = hashlib.sha256(f"{kind}:{secret}".encode()).digest()

    @F.pandas_udf("string")
    def number(values: pd.Series) -> pd.Series:
        one = lambda text: str(int.from_bytes(hmac.digest(key, text.encode(), "sha256")) % 10**PHONE_DIGITS).zfill(PHONE_DIGITS)
        return values.map(one, na_action="ignore")

    return number


def masked_tables(src: Mapping[str, DataFrame], secret: str) -> dict[str, DataFrame]:
    """The tables with made-up emails, phone numbers and addresses, and without passwords and postal codes.

    Contact data that is equal but for case, padding or the form of a phone number stays equal, so accounts of one
    person can still be linked. Made-up phone numbers are longer than real ones and emails have a domain that cannot
    exist, so none is anybody's. All other columns are copied as they are."""
    filled = lambda text: F.when(text != "", text)
    email = pseudonym(secret, "email")(filled(clean_email("email")))
    phone = pseudonym(secret, "phone")(filled(phone_digits("phone_number")))
    users = src["users"].withColumns({
        "email": F.concat(F.lit("user"), email, F.lit("@masked.invalid")),
        "phone_number": F.concat(F.lit("+62"), phone),
        "password_hash": F.lit(None).cast("string"),
    })
    made_up = F.concat(F.lit("Jalan Contoh No. "), F.col("address_id"))
    addresses = src["user_addresses"].withColumns({
        "full_address": F.when(F.col("full_address").isNotNull(), made_up),
        "postal_code": F.lit(None).cast("string"),
    })
    return dict(src, users=users, user_addresses=addresses)


def copy_masked(warehouse: Warehouse, src: Mapping[str, DataFrame], secret: str) -> None:
    """Write the masked copy of every table to the ``masked`` layer. The secret is not stored."""
    for name, table in masked_tables(src, secret).items():
        warehouse.write(table, "masked", name, FIRST_LOAD)


def source_masked_copy(spark: SparkSession, source_dir: str, secret: str | None = None) -> DataFrame:
    """Copy all nine tables without personal data and return the copied users. The same ``secret`` gives the same
    copy again; without one, a new secret is drawn and forgotten."""
    warehouse = Warehouse.fresh(spark, "masked-copy")
    copy_masked(warehouse, source_frames(spark, source_dir), secret or secrets.token_hex(32))
    return warehouse.read("masked", "users")
