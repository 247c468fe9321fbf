"""Column expressions: parsing of landing text, calendar helpers, stock metrics."""

from shelfstack.functions.parsing import (
    clean_text,
    parse_decimal,
    parse_int,
    parse_long,
    parse_timestamp,
    utc_date,
    utc_hour,
    utc_month,
)
