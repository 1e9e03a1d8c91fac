"""Column specs and declared table types of the sales tables.

Every table is a flat, all-nullable struct. Text columns are Spark strings in flight and carry a
declared character width in table DDL; the widths are checked explicitly on every write (see
``ordertide.functions.checks``) so that the result does not depend on the write route.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class ColumnSpec:
    """One sales column: its CSV header, its table name, its Spark type and its declared width."""

    header: str
    name: str
    dtype: T.DataType
    width: int | None = None

    @property
    def is_text(self) -> bool:
        return isinstance(self.dtype, T.StringType)

    @property
    def ddl_type(self) -> str:
        if self.width is not None:
            return f"VARCHAR({self.width})"
        return self.dtype.simpleString().upper()


# The fourteen sales columns in table order: CSV header, table column, type and declared width.
SALES_COLUMNS: tuple[ColumnSpec, ...] = (
    ColumnSpec("uuid", "uuid", T.LongType()),
    ColumnSpec("Country", "country", T.StringType(), 100),
    ColumnSpec("ItemType", "item_type", T.StringType(), 50),
    ColumnSpec("SalesChannel", "sales_channel", T.StringType(), 20),
    ColumnSpec("OrderPriority", "order_priority", T.StringType(), 5),
    ColumnSpec("OrderDate", "order_date", T.StringType(), 20),
    ColumnSpec("Region", "region", T.StringType(), 100),
    ColumnSpec("ShipDate", "ship_date", T.StringType(), 20),
    ColumnSpec("UnitsSold", "units_sold", T.IntegerType()),
    ColumnSpec("UnitPrice", "unit_price", T.DecimalType(10, 2)),
    ColumnSpec("UnitCost", "unit_cost", T.DecimalType(10, 2)),
    ColumnSpec("TotalRevenue", "total_revenue", T.DecimalType(15, 2)),
    ColumnSpec("TotalCost", "total_cost", T.DecimalType(15, 2)),
    ColumnSpec("TotalProfit", "total_profit", T.DecimalType(15, 2)),
)

SALES_NAMES: tuple[str, ...] = tuple(c.name for c in SALES_COLUMNS)
SALES_HEADERS: tuple[str, ...] = tuple(c.header for c in SALES_COLUMNS)
NUMERIC_COLUMNS: tuple[ColumnSpec, ...] = tuple(c for c in SALES_COLUMNS if not c.is_text)
TEXT_COLUMNS: tuple[ColumnSpec, ...] = tuple(c for c in SALES_COLUMNS if c.is_text)

SALES_SCHEMA = T.StructType([T.StructField(c.name, c.dtype, True) for c in SALES_COLUMNS])

# Raw rows as the landing data holds them: the file a line came from, the fourteen sales fields
# under their header names and the sender's free-text comment, all text.
RAW_SOURCE_COLUMN = "source_file"
RAW_EXTRA_HEADERS: tuple[str, ...] = ("Comment",)
RAW_HEADERS: tuple[str, ...] = SALES_HEADERS + RAW_EXTRA_HEADERS
RAW_TEXT_SCHEMA = T.StructType([T.StructField(h, T.StringType(), True) for h in RAW_HEADERS])

# Roll-up measures, stored after the grouping keys.
ROLLUP_SUM_TYPE = T.DecimalType(18, 2)
ROLLUP_MEASURES: tuple[tuple[str, T.DataType], ...] = (
    ("total_revenue", ROLLUP_SUM_TYPE),
    ("total_cost", ROLLUP_SUM_TYPE),
    ("total_profit", ROLLUP_SUM_TYPE),
    ("total_units_sold", T.LongType()),
    ("order_count", T.LongType()),
)

REGION_KEYS: tuple[str, ...] = ("region",)
COUNTRY_ITEM_KEYS: tuple[str, ...] = ("country", "item_type")


def spec(name: str) -> ColumnSpec:
    for c in SALES_COLUMNS:
        if c.name == name:
            return c
    raise KeyError(name)


def rollup_schema(keys: tuple[str, ...] | list[str]) -> T.StructType:
    """Schema of a stored roll-up: the key columns (as the sales table types them), then measures."""
    fields = [T.StructField(k, spec(k).dtype if k in SALES_NAMES else T.StringType(), True) for k in keys]
    fields += [T.StructField(n, t, True) for n, t in ROLLUP_MEASURES]
    return T.StructType(fields)


def declared_widths(columns: tuple[str, ...] | list[str]) -> dict[str, int]:
    """Declared character widths of the given table columns that are width-limited text."""
    return {c.name: c.width for c in SALES_COLUMNS if c.name in columns and c.width is not None}


def table_ddl(schema: T.StructType, widths: dict[str, int] | None = None) -> str:
    """Column list for ``CREATE TABLE``: declared VARCHAR widths where given, Spark types elsewhere."""
    widths = widths or {}
    parts = []
    for f in schema.fields:
        t = f"VARCHAR({widths[f.name]})" if f.name in widths else f.dataType.simpleString().upper()
        parts.append(f"`{f.name}` {t}")
    return ", ".join(parts)


SALES_DDL = table_ddl(SALES_SCHEMA, declared_widths(SALES_NAMES))
