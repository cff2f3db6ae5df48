"""Schema definitions for each extract: column names, data types and the planning system's source headers."""

from __future__ import annotations

from collections.abc import Container

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
WHOLE = LongType()
NUMBER = DoubleType()
TIME = TimestampNTZType()
DAY = DateType()

NAN_SETTING = "spark.millrace.extractsHoldNaN"

# Source types that Spark's Parquet reader can losslessly convert to each declared type.
_READABLE_AS = {
    TEXT: {"string"},
    WHOLE: {"bigint", "int", "smallint", "tinyint"},
    NUMBER: {"double", "float", "int", "smallint", "tinyint"},
    TIME: {"timestamp_ntz", "timestamp", "date"},
    DAY: {"date"},
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input, is duplicated, or has an incompatible type."""


class Layout:
    """The schema and column mapping of an extract, with each column given as (name, type, source header)."""

    def __init__(self, name: str, *columns: tuple[str, DataType, str]):
        self.name = name
        self.schema = StructType(
            [StructField(column, data_type) for column, data_type, _ in columns]
        )
        self.columns = self.schema.names
        self.headers = [header for _, _, header in columns]

    def without(self, *columns: str) -> Layout:
        """Return a copy of this layout without ``columns``, for jobs that do not need them."""
        field_headers = zip(self.schema, self.headers)
        return Layout(
            self.name,
            *(
                (f.name, f.dataType, header)
                for f, header in field_headers
                if f.name not in columns
            ),
        )

    def locate(self, source_columns: list[str]) -> list[str]:
        """Resolve each declared column to its name in ``source_columns``.

        Columns match by declared name or source header, ignoring position and surrounding whitespace.
        """
        resolved = []
        for column, header in zip(self.columns, self.headers):
            matches = [
                name for name in source_columns if name.strip() in (column, header)
            ]
            if len(matches) != 1:
                problem = "repeats" if matches else "lacks"
                raise SchemaError(
                    f"{self.name} {problem} column {column} ('{header}'); it has {source_columns}"
                )
            resolved.append(matches[0])
        return resolved

    def stored_schema(
        self, source_schema: StructType, untyped: Container[str] = ()
    ) -> StructType:
        """Validate a Parquet table's ``source_schema`` and return the declared schema with the source column names.

        Type checks are skipped for ``untyped`` columns, whose types are only inferred.
        """
        fields = []
        for name, field in zip(self.locate(source_schema.names), self.schema):
            source_type = source_schema[name].dataType.simpleString()
            if name not in untyped and source_type not in _READABLE_AS[field.dataType]:
                raise SchemaError(
                    f"{self.name}.{field.name} is {source_type}, not {field.dataType.simpleString()}"
                )
            fields.append(StructField(name, field.dataType))
        return StructType(fields)

    def rename(self, df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """Select the declared columns of ``df``, aliased to their declared names, followed by the ``keep`` columns."""
        name_pairs = zip(self.locate(df.columns), self.columns)
        return df.select(
            *(
                col(f"`{source_name}`").alias(column)
                for source_name, column in name_pairs
            ),
            *keep,
        )

    def conform(self, df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """Rename and cast columns to the declared schema, convert NaN to null, and append the ``keep`` columns.

        NaN denotes a missing value, but converting it prevents predicate pushdown on double columns. If the
        extracts are known to contain no NaN, set ``spark.millrace.extractsHoldNaN`` to false to skip the conversion.
        """
        may_contain_nan = df.sparkSession.conf.get(NAN_SETTING, "true") == "true"
        expressions = []
        for source_name, field in zip(self.locate(df.columns), self.schema):
            expr = f"CAST(`{source_name}` AS {field.dataType.simpleString()})"
            if field.dataType == NUMBER and may_contain_nan:
                expr = f"nanvl({expr}, NULL)"
            expressions.append(f"{expr} AS {field.name}")
        return df.selectExpr(*expressions, *keep)

    def with_headers(self, df: DataFrame) -> DataFrame:
        """Select the declared columns and rename them to their source headers. This is the inverse of `rename`."""
        return df.select(*self.columns).toDF(*self.headers)


LABOR = Layout(
    "labor",
    ("row_seq", WHOLE, "row_seq"),
    ("fiscal_period", TEXT, "Fiscal year/period"),
    ("material", TEXT, "Order - Material (Key)"),
    ("material_text", TEXT, "Order - Material (Text)"),
    ("order_id", TEXT, "Order"),
    ("operation", TEXT, "Operation"),
    ("work_center", TEXT, "Work Center"),
    ("std_text_key", TEXT, "Standard Text Key"),
    ("operation_text", TEXT, "Operation Text"),
    ("end_ts", TIME, "End Date"),
    ("operation_qty", NUMBER, "Operation Quantity"),
    ("hours_worked", NUMBER, "Hours Worked"),
    ("labor_rate", NUMBER, "Labor Rate"),
    ("labor_cost", NUMBER, "Labor Cost"),
    ("overhead_rate", NUMBER, "Overhead Rate"),
    ("overhead_cost", NUMBER, "Overhead Cost"),
)
ROUTING = Layout(
    "routing",
    ("material", TEXT, "Material"),
    ("operation", WHOLE, "Operation Number"),
    ("std_text_key", TEXT, "Standard Text Key"),
    ("base_qty", NUMBER, "Base Quantity"),
    ("setup", NUMBER, "Setup"),
    ("setup_unit", TEXT, "Unit_Setup"),
    ("labor_run", NUMBER, "Labor Run"),
    ("labor_run_unit", TEXT, "Unit_Labor Run"),
)
BURDEN_RATES = Layout(
    "burden_rates",
    ("std_text_key", TEXT, "ST KEY"),
    ("work_center", TEXT, "WC"),
    ("burden_rate", NUMBER, "BUR_RATE"),
)
OVS_ORDERS = Layout(
    "ovs_orders",
    ("fiscal_period", TEXT, "Fiscal year / period"),
    ("material", TEXT, "OVS Material - Key"),
    ("operation", TEXT, "OVS Operation"),
    ("operation_desc", TEXT, "Operation Description"),
    ("po_amount", NUMBER, "PO Amount"),
    ("po_price", NUMBER, "PO Price"),
)
QUARTER_CALENDAR = Layout(
    "quarter_calendar",
    ("quarter_label", TEXT, "Q+YR"),
    ("cal_year", WHOLE, "YR"),
    ("cal_month", WHOLE, "MONTH"),
)
PURCHASE_HISTORY = Layout(
    "purchase_history",
    ("row_seq", WHOLE, "row_seq"),
    ("period_key", TEXT, "period_key"),
    ("material", TEXT, "Material - Key"),
    ("price_text", TEXT, "PO Converted Price (Avg)"),
)
VENDOR_HISTORY = Layout(
    "vendor_history",
    ("row_seq", WHOLE, "row_seq"),
    ("period_key", TEXT, "period_key"),
    ("material", TEXT, "Material - Key"),
    ("vendor", TEXT, "vendor"),
)
# Purchase and vendor history as the planning system stores them: one table per period, named by its period key.
PERIOD_PRICES = Layout(
    "period_prices",
    ("row_seq", WHOLE, "row_seq"),
    ("material", TEXT, "Material - Key"),
    ("price_text", TEXT, "PO Converted Price (Avg)"),
)
PERIOD_VENDORS = Layout(
    "period_vendors",
    ("row_seq", WHOLE, "row_seq"),
    ("material", TEXT, "Material - Key"),
    ("vendor", TEXT, "vendor"),
)
FRAMES = Layout("frames", ("part_number", TEXT, "PART NUMBER"))
EXTRA_EXCLUSIONS = Layout("extra_exclusions", ("part_number", TEXT, "PART NUMBER"))
COST_OVERRIDES = Layout(
    "cost_overrides",
    ("material", TEXT, "material"),
    ("actual_cost", NUMBER, "actual_cost"),
)
BOM_LINES = Layout(
    "bom_lines",
    ("material", TEXT, "material"),
    ("component", TEXT, "component"),
    ("qty_per", NUMBER, "qty_per"),
)
SALES_ORDERS = Layout(
    "sales_orders",
    ("row_seq", WHOLE, "row_seq"),
    ("order_id", TEXT, "order_id"),
    ("material", TEXT, "material"),
    ("customer", TEXT, "customer"),
    ("order_date", DAY, "order_date"),
    ("due_date", DAY, "due_date"),
    ("ship_date", DAY, "ship_date"),
    ("quantity", NUMBER, "quantity"),
    ("unit_price", NUMBER, "unit_price"),
)
