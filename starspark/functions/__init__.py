"""Column expressions shared by the operators (all built-in Spark functions)."""

from starspark.functions.calendar import calendar_columns, calendar_sql, week_of_year
from starspark.functions.hashing import hash_payload, row_hash, utf16_length, utf16_length_sql
from starspark.functions.text import last_name

__all__ = [
    "calendar_columns",
    "calendar_sql",
    "hash_payload",
    "last_name",
    "row_hash",
    "utf16_length",
    "utf16_length_sql",
    "week_of_year",
]
