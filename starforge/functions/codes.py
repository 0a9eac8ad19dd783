"""Code dictionaries and lookups.

Each source code is trimmed of spaces and upper-cased before the lookup;
NULL, blank and unknown codes get the default label.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code-to-label dictionaries of the silver load.  The mixed casing of the
# labels is intentional: it is what the warehouse publishes.
MARITAL_STATUS = {"M": "MARRIED", "S": "SINGLE"}
CRM_GENDER = {"M": "MALE", "F": "FEMALE"}
PRODUCT_LINE = {"M": "MOUNTAIN", "R": "Road", "S": "Other Sales", "T": "Touring"}
ERP_GENDER = {"M": "Male", "MALE": "Male", "F": "Female", "FEMALE": "Female"}
# Country codes that are spelled out; every other value passes through as sent.
COUNTRY = {"DE": "Germany", "US": "United States", "USA": "United States"}

UNKNOWN = "N/A"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lookup(code: Column, mapping: dict[str, str]) -> Column | None:
    expr = None
    for label in dict.fromkeys(mapping.values()):
        keys = [k for k, v in mapping.items() if v == label]
        cond = code.isin(keys)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def decode_codes(c, mapping: dict[str, str], default: str = UNKNOWN) -> Column:
    """Label of ``upper(trim(c))`` in ``mapping``; anything else gives ``default``."""
    code = F.upper(F.trim(_col(c)))
    return _lookup(code, mapping).otherwise(F.lit(default))


def normalize_country(c, mapping: dict[str, str] = COUNTRY,
                      default: str = UNKNOWN) -> Column:
    """Spell out known country codes; NULL or blank gives ``default``.

    Values that are neither pass through exactly as sent, untrimmed.
    """
    c = _col(c)
    code = F.upper(F.trim(c))
    return (_lookup(code, mapping)
            .when(c.isNull() | (F.trim(c) == F.lit("")), F.lit(default))
            .otherwise(c))


def prefer_source(primary, fallback, unknown: str = UNKNOWN) -> Column:
    """The primary value unless it is ``unknown`` or NULL, then the fallback."""
    primary, fallback = _col(primary), _col(fallback)
    return (F.when(primary != F.lit(unknown), primary)
            .otherwise(F.coalesce(fallback, F.lit(unknown))))
