"""Dictionary recoding of scalars and array elements."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F


def _map(mapping: Mapping) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def lookup(c: Column, mapping: Mapping) -> Column:
    """Mapped value, or null when the value is not a key (or is null)."""
    if not mapping:
        return F.lit(None)
    return F.element_at(_map(mapping), c) if mapping else F.lit(None)


def recode(c: Column, mapping: Mapping) -> Column:
    """Mapped value when the value is a key, else the value unchanged."""
    return F.when(c.isNull(), c).otherwise(F.coalesce(lookup(c, mapping), c))


def recode_elements(c: Column, mapping: Mapping, lower: bool = True) -> Column:
    """Drop null elements, optionally lower-case each one, then recode it."""
    mp = _map(mapping)

    def one(x: Column) -> Column:
        v = F.lower(x) if lower else x
        return F.coalesce(F.element_at(mp, v), v)

    return F.transform(F.filter(c, lambda x: x.isNotNull()), one)


def coerce_allowed(c: Column, allowed, default: str) -> Column:
    """Keep the value when it is exactly one of ``allowed``; otherwise ``default``.

    Null becomes the default as well.  The test is case- and space-sensitive.
    """
    return F.when(c.isin(list(allowed)), c).otherwise(F.lit(default))
