"""Column expressions used by the cleansing and checking steps.

All of them are built from ``pyspark.sql.functions`` so they run inside
whole-stage code generation; none calls back into Python.
"""

from starforge.functions.text import (fold, trim_spaces, is_blank, is_padded,
                                      strip_prefix, remove_separator,
                                      split_composite_key)
from starforge.functions.codes import (decode_codes, normalize_country,
                                       prefer_source, MARITAL_STATUS, CRM_GENDER,
                                       PRODUCT_LINE, ERP_GENDER, COUNTRY)
from starforge.functions.dates import int_to_date, null_future_date, to_day, whole_years
from starforge.functions.measures import repair_sales, repair_price, default_null

__all__ = [
    "fold", "trim_spaces", "is_blank", "is_padded", "strip_prefix",
    "remove_separator", "split_composite_key", "decode_codes",
    "normalize_country", "prefer_source", "MARITAL_STATUS", "CRM_GENDER",
    "PRODUCT_LINE", "ERP_GENDER", "COUNTRY", "int_to_date", "null_future_date",
    "to_day", "whole_years", "repair_sales", "repair_price", "default_null",
]
