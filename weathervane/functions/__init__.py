"""Column expressions used inside the jobs; all run in the JVM."""

from weathervane.functions.formatting import (
    format_alert_date,
    format_temperature,
    number_to_text,
    to_fahrenheit,
)
from weathervane.functions.json import (
    is_json_number,
    is_json_object,
    is_json_object_text,
    is_json_string,
    json_double,
    json_text,
    json_type,
    parse_json_value,
)
from weathervane.functions.parsing import (
    is_decimal_text,
    is_iso_local_date_time,
    parse_alert_date,
    parse_temperature_text,
    recency_cutoff,
)

__all__ = [
    "format_alert_date",
    "format_temperature",
    "number_to_text",
    "to_fahrenheit",
    "is_json_number",
    "is_json_object",
    "is_json_object_text",
    "is_json_string",
    "json_double",
    "json_text",
    "json_type",
    "parse_json_value",
    "is_decimal_text",
    "is_iso_local_date_time",
    "parse_alert_date",
    "parse_temperature_text",
    "recency_cutoff",
]
