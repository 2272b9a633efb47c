"""Column expressions that clean raw text cells (all native Spark SQL)."""

from haulwise.functions.dates import (
    duration_days,
    first_of_month,
    local_micros,
    parse_dayfirst,
    with_parsed_date,
)
from haulwise.functions.numbers import coerce_numeric, repair_year, validate_month
from haulwise.functions.text import (
    with_equipment_key,
    normalize_header,
    normalize_order_class,
    strip_accents,
    unicode_trim,
    whitespace_class,
)

__all__ = [
    "with_equipment_key",
    "duration_days",
    "first_of_month",
    "local_micros",
    "normalize_header",
    "parse_dayfirst",
    "unicode_trim",
    "whitespace_class",
    "with_parsed_date",
]
