"""Repeatable pseudo-random draws from a hash of the row key.

Draws depend only on the seed, a label and the key, never on ``rand``, so a dirty copy is the same
after repartitioning, a retry on another executor, or a rerun.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw(seed: int | str, label: str, key: Column | str, modulus: int = 100) -> Column:
    """An integer in ``[0, modulus)``: the first eight hex digits of the lower-case hex MD5 of
    ``'<seed>|<label>|<key as text>'`` read as an integer, modulo ``modulus``."""
    key = F.col(key) if isinstance(key, str) else key
    text = F.concat_ws("|", F.lit(str(seed)), F.lit(label), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long") % F.lit(modulus)


def order_code(prefix: str, seq: Column | str, token: Column | str) -> Column:
    """``ORD-<prefix>-<seq>-<first six characters of token, upper-case>``."""
    seq = F.col(seq) if isinstance(seq, str) else seq
    token = F.col(token) if isinstance(token, str) else token
    return F.format_string("ORD-%s-%s-%s", F.lit(prefix), seq.cast("string"), F.upper(F.substring(token, 1, 6)))
