"""Parsing of collector time stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
DMY_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$"


def scrape_time_format(c: Column) -> Column:
    """'iso', 'dmy' or 'unparsed' for a scrape time text."""
    iso = F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss"))
    dmy = F.try_to_timestamp(c, F.lit("dd/MM/yyyy HH:mm"))
    return (
        F.when(c.rlike(ISO_PATTERN) & iso.isNotNull(), F.lit("iso"))
        .when(c.rlike(DMY_PATTERN) & dmy.isNotNull(), F.lit("dmy"))
        .otherwise(F.lit("unparsed"))
    )


def parse_scrape_time(c: Column) -> Column:
    """Timestamp of 'YYYY-MM-DD HH:MM:SS' or 'DD/MM/YYYY HH:MM' text, else null.

    The session time zone decides how the wall-clock text is read; jobs run
    with UTC.
    """
    iso = F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss"))
    dmy = F.try_to_timestamp(c, F.lit("dd/MM/yyyy HH:mm"))
    return F.when(c.rlike(ISO_PATTERN), iso).when(c.rlike(DMY_PATTERN), dmy)
