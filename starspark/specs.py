"""Declarative description of a Type 2 dimension.

One :class:`DimensionSpec` replaces per-table copies of every SCD2 step: the
operators in :mod:`starspark.operators.scd2` read the business key, surrogate key,
hashed attributes and stored attributes from it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StructType

from starspark import schemas


@dataclass(frozen=True)
class DimensionSpec:
    """A Type 2 dimension.

    ``hashed`` are the attributes whose change opens a new version, in hash order;
    ``attributes`` are all stored attribute columns in table order (derived ones,
    such as a last name computed from a full name, are stored but not hashed).
    ``dim_table`` is the dimension's id in the hash log.
    """

    name: str
    table: str
    dim_table: int
    business_key: str
    surrogate_key: str
    hashed: tuple[str, ...]
    attributes: tuple[str, ...]

    @property
    def schema(self) -> StructType:
        return schemas.WAREHOUSE_SCHEMAS[self.table]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


CUSTOMER = DimensionSpec(
    name="customer",
    table="dim_customer",
    dim_table=1,
    business_key="customer_id",
    surrogate_key="customer_key",
    hashed=("customer_name", "customer_category_name"),
    attributes=("customer_name", "customer_category_name"),
)
SALESPERSON = DimensionSpec(
    name="salesperson",
    table="dim_salesperson",
    dim_table=2,
    business_key="salesperson_id",
    surrogate_key="salesperson_key",
    hashed=("employee_full_name",),
    attributes=("employee_last_name", "employee_full_name"),
)
PRODUCT = DimensionSpec(
    name="product",
    table="dim_product",
    dim_table=3,
    business_key="sku_number",
    surrogate_key="product_key",
    hashed=("product_name",),
    attributes=("product_name",),
)

SPECS: tuple[DimensionSpec, ...] = (CUSTOMER, SALESPERSON, PRODUCT)


def spec_named(name: str) -> DimensionSpec:
    for spec in SPECS:
        if spec.name == name:
            return spec
    raise KeyError(name)
