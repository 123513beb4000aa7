"""Sales facts: key resolution, measures and incremental loading.

A line is loaded once, against the dimension versions current at load time, and is
never updated or deleted; later edits of a loaded line are ignored. A line whose
customer, salesperson or product has no current version is skipped and retried on
every later load, because loading is an anti join on ``order_line_id`` rather than
a high-water mark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starspark.functions.calendar import date_key_sql
from starspark.operators.keys import number_rows

FACT_COLUMNS = (
    "fact_sales_key", "customer_key", "salesperson_key", "product_key", "date_key",
    "order_line_id", "quantity", "unit_price", "sales",
)

# Line column -> (map business key, map surrogate key) for each dimension.
LINE_KEYS = {
    "customer_id": ("customer_id", "customer_key"),
    "salesperson_person_id": ("salesperson_id", "salesperson_key"),
    "stock_item_id": ("sku_number", "product_key"),
}


def resolve_keys(lines: DataFrame, key_maps: dict[str, DataFrame], how: str = "inner") -> DataFrame:
    """Replace the three business keys by current surrogate keys.

    ``key_maps`` maps each line column in :data:`LINE_KEYS` to a DataFrame of
    (business key, surrogate key). With ``how='inner'`` lines that miss any map,
    NULL ids included, are dropped; ``how='left'`` keeps them with NULL keys.
    Joins are plain equi-joins: adaptive execution broadcasts a map that is small
    at run time and splits skewed keys (one customer can hold many orders).
    """
    out = lines
    for line_col, (bk, sk) in LINE_KEYS.items():
        m = key_maps[line_col].select(F.col(bk).alias(line_col), F.col(sk))
        out = out.join(m, line_col, how)
    return out


#: Values derived from a line and its order's date.
MEASURES = {
    "date_key": date_key_sql("order_date"),
    "sales": "try_cast(CAST(quantity AS DECIMAL(10,0)) * unit_price AS DECIMAL(18,2))",
}


def sales_measures(lines: DataFrame) -> DataFrame:
    """``date_key`` from the order date and ``sales = quantity * unit_price`` exactly.

    A product that does not fit decimal(18,2) becomes NULL, which the fact table's
    not-null rule then rejects, failing the load instead of storing a wrong value.
    """
    return lines.selectExpr("*", *[f"{value} AS {name}" for name, value in MEASURES.items()])


def fact_rows(resolved: DataFrame, start_key: int) -> DataFrame:
    """Fact rows with ``fact_sales_key`` = start_key+1.. in order_line_id order.

    Missing measures are derived after the rows are numbered, so they aren't moved.
    """
    measured = "sales" in resolved.columns
    moved = [c for c in FACT_COLUMNS[1:] if measured or c not in MEASURES] + ([] if measured else ["order_date"])
    keyed = number_rows(resolved.select(*moved), ["order_line_id"], "fact_sales_key", start_key)
    return (keyed if measured else sales_measures(keyed)).select(*FACT_COLUMNS)

