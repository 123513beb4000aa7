"""Calendar attributes of a date, as stored in the date dimension.

Weeks start on Monday and week 1 is the week holding 1 January, so weeks run from
1 to 54 and differ from ISO weeks. Names are lower-case Swedish by default.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month names, January to December, and weekday names, Monday to Sunday.
MONTH_NAMES = {
    "sv": ["januari", "februari", "mars", "april", "maj", "juni", "juli", "augusti",
           "september", "oktober", "november", "december"],
    "en": ["january", "february", "march", "april", "may", "june", "july", "august",
           "september", "october", "november", "december"],
}
WEEKDAY_NAMES = {
    "sv": ["måndag", "tisdag", "onsdag", "torsdag", "fredag", "lördag", "söndag"],
    "en": ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"],
}


def _names(names: list[str]) -> str:
    return "array(" + ", ".join(f"'{n}'" for n in names) + ")"


def date_key_sql(d: str) -> str:
    """YYYYMMDD as an integer."""
    return f"CAST(year({d}) * 10000 + month({d}) * 100 + dayofmonth({d}) AS INT)"


def week_of_year_sql(d: str) -> str:
    """Monday-first week number; week 1 holds 1 January (range 1-54)."""
    return f"(dayofyear({d}) - 1 + weekday(trunc({d}, 'year'))) DIV 7 + 1"


def calendar_sql(d: str = "date", locale: str = "sv") -> list[str]:
    """The eleven date-dimension columns for date expression ``d``, in table order."""
    return [
        f"{date_key_sql(d)} AS date_key",
        f"{d} AS date",
        f"CAST(year({d}) AS SMALLINT) AS year",
        f"CAST(month({d}) AS TINYINT) AS month",
        f"element_at({_names(MONTH_NAMES[locale])}, month({d})) AS month_name",
        f"CAST(weekday({d}) + 1 AS TINYINT) AS weekday",
        f"element_at({_names(WEEKDAY_NAMES[locale])}, weekday({d}) + 1) AS weekday_name",
        f"CAST({week_of_year_sql(d)} AS TINYINT) AS week",
        f"CAST(dayofmonth({d}) AS TINYINT) AS day",
        f"CAST(quarter({d}) AS TINYINT) AS quarter_number",
        f"concat('Q', CAST(quarter({d}) AS STRING)) AS quarter_name",
    ]


def date_key(d: str) -> Column:
    return F.expr(date_key_sql(d))


def week_of_year(d: str) -> Column:
    return F.expr(week_of_year_sql(d))


def calendar_columns(d: str = "date", locale: str = "sv") -> list[Column]:
    return [F.expr(e) for e in calendar_sql(d, locale)]
