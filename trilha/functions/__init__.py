"""Column functions: parsing of locale-formatted text, text cleanup, labels and report formats."""

from trilha.functions.format import format_brl
from trilha.functions.parse import (
    parse_amount,
    parse_date,
    parse_unsigned,
    strict_amount,
    strict_date,
    strict_unsigned,
)
from trilha.functions.text import (
    blank_to_null,
    city_state_label,
    group_key,
    short_trip_label,
    trim_spaces,
)

__all__ = [
    "blank_to_null", "city_state_label", "format_brl", "group_key", "parse_amount",
    "parse_date", "parse_unsigned", "short_trip_label", "strict_amount", "strict_date",
    "strict_unsigned", "trim_spaces",
]
