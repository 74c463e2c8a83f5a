"""Constants shared by the loads: audit values and the default run times of the shop's daily job."""

from __future__ import annotations

# Value of the ``_source_system`` audit column on every bronze row.
SOURCE_SYSTEM = "postgres_oltp"

# The first full load reads the source at this time (run time of the first daily run).
FIRST_RUN_AT = "2026-03-27 00:30:00"

# Daily runs start half an hour after midnight; the watermark cutoff is the previous midnight.
RUN_TIME_OF_DAY = "00:30:00"

# Statuses and labels are cut to this many characters in silver.
LABEL_WIDTH = 15
