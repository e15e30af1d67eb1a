"""The retail source schema: its eight tables, their keys and tracked columns.

Everything retail-specific that the generic operators need is declared here:
column names and declared types of each source table, the history key (a
SHA-1 surrogate for the three tables without a single-column key), and the
columns whose change opens a new version.
"""

from __future__ import annotations

from strata.operators.scd2 import HistorySpec

#: Schema of the source database that is copied to bronze.
SOURCE_SCHEMA = "dbo"

#: Declared column types of each source table, in source column order.
SOURCE_COLUMNS: dict[str, tuple[tuple[str, str], ...]] = {
    "sales": (
        ("OrderKey", "bigint"),
        ("LineNumber", "int"),
        ("OrderDate", "date"),
        ("DeliveryDate", "date"),
        ("CustomerKey", "bigint"),
        ("StoreKey", "int"),
        ("ProductKey", "bigint"),
        ("Quantity", "int"),
        ("UnitPrice", "decimal(18,4)"),
        ("NetPrice", "decimal(18,4)"),
        ("UnitCost", "decimal(18,4)"),
        ("CurrencyCode", "string"),
        ("ExchangeRate", "decimal(18,6)"),
    ),
    "orders": (
        ("OrderKey", "bigint"),
        ("CustomerKey", "bigint"),
        ("StoreKey", "int"),
        ("OrderDate", "date"),
        ("DeliveryDate", "date"),
        ("CurrencyCode", "string"),
    ),
    "order_rows": (
        ("OrderKey", "bigint"),
        ("LineNumber", "int"),
        ("ProductKey", "bigint"),
        ("Quantity", "int"),
        ("UnitPrice", "decimal(18,4)"),
        ("NetPrice", "decimal(18,4)"),
        ("UnitCost", "decimal(18,4)"),
    ),
    "customer": (
        ("CustomerKey", "bigint"),
        ("GeoAreaKey", "int"),
        ("StartDT", "date"),
        ("EndDT", "date"),
        ("Continent", "string"),
        ("Gender", "string"),
        ("Title", "string"),
        ("GivenName", "string"),
        ("MiddleInitial", "string"),
        ("Surname", "string"),
        ("StreetAddress", "string"),
        ("City", "string"),
        ("State", "string"),
        ("StateFull", "string"),
        ("ZipCode", "string"),
        ("Country", "string"),
        ("CountryFull", "string"),
        ("Birthday", "date"),
        ("Age", "int"),
        ("Occupation", "string"),
        ("Company", "string"),
        ("Vehicle", "string"),
        ("Latitude", "double"),
        ("Longitude", "double"),
    ),
    "product": (
        ("ProductKey", "bigint"),
        ("ProductCode", "string"),
        ("ProductName", "string"),
        ("Manufacturer", "string"),
        ("Brand", "string"),
        ("Color", "string"),
        ("WeightUnit", "string"),
        ("Weight", "double"),
        ("Cost", "decimal(18,4)"),
        ("Price", "decimal(18,4)"),
        ("CategoryKey", "int"),
        ("CategoryName", "string"),
        ("SubCategoryKey", "int"),
        ("SubCategoryName", "string"),
    ),
    "store": (
        ("StoreKey", "int"),
        ("StoreCode", "int"),
        ("GeoAreaKey", "int"),
        ("CountryCode", "string"),
        ("CountryName", "string"),
        ("State", "string"),
        ("OpenDate", "date"),
        ("CloseDate", "date"),
        ("Description", "string"),
        ("SquareMeters", "int"),
        ("Status", "string"),
    ),
    "date": (
        ("Date", "date"),
        ("DateKey", "int"),
        ("Year", "int"),
        ("YearQuarter", "string"),
        ("YearQuarterNumber", "int"),
        ("Quarter", "string"),
        ("YearMonth", "string"),
        ("YearMonthShort", "string"),
        ("YearMonthNumber", "int"),
        ("Month", "string"),
        ("MonthShort", "string"),
        ("MonthNumber", "int"),
        ("DayofWeek", "string"),
        ("DayofWeekShort", "string"),
        ("DayofWeekNumber", "int"),
        ("WorkingDay", "int"),
        ("WorkingDayNumber", "int"),
    ),
    "currency_exchange": (
        ("Date", "date"),
        ("FromCurrency", "string"),
        ("ToCurrency", "string"),
        ("Exchange", "decimal(18,6)"),
    ),
}

#: Source tables in the order reports list them.
TABLES: tuple[str, ...] = (
    "sales",
    "orders",
    "order_rows",
    "customer",
    "product",
    "store",
    "date",
    "currency_exchange",
)

#: File stem of each source table among the raw extracts.
RAW_NAMES: dict[str, str] = {
    "sales": "raw_sales",
    "orders": "raw_orders",
    "order_rows": "raw_order_rows",
    "customer": "raw_customer",
    "product": "raw_product",
    "store": "raw_store",
    "date": "raw_calendar",
    "currency_exchange": "raw_currency_exchange",
}

#: Column of the raw extracts that tells the daily full copies apart.
LOAD_DATE = "LoadDate"

#: Customer columns whose change opens a new customer version.
CUSTOMER_TRACKED = ("StreetAddress", "City", "State", "ZipCode", "Occupation", "Company")

#: Natural key parts of each table, as the quality reports see them.
NATURAL_KEYS: dict[str, tuple[str, ...]] = {
    "sales": ("OrderKey", "LineNumber"),
    "orders": ("OrderKey",),
    "order_rows": ("OrderKey", "LineNumber"),
    "customer": ("CustomerKey",),
    "product": ("ProductKey",),
    "store": ("StoreKey",),
    "date": ("DateKey",),
    "currency_exchange": ("Date", "FromCurrency", "ToCurrency"),
}


def columns(table: str) -> tuple[str, ...]:
    return tuple(c for c, _ in SOURCE_COLUMNS[table])


def types(table: str) -> dict[str, str]:
    return dict(SOURCE_COLUMNS[table])


def ddl(table: str) -> str:
    """Declared schema of a source table as a DDL string."""
    return ", ".join(f"`{c}` {t}" for c, t in SOURCE_COLUMNS[table])


def _spec(name: str, key: str, key_parts=None, tracked=None) -> HistorySpec:
    return HistorySpec(
        name=name,
        columns=columns(name),
        key=key,
        key_parts=key_parts,
        tracked=tracked,
        invalidate_hard_deletes=True,
        types=types(name),
    )


#: How each source table is historized.
HISTORY_SPECS: dict[str, HistorySpec] = {
    "sales": _spec("sales", "SalesKey", key_parts=("OrderKey", "LineNumber")),
    "orders": _spec("orders", "OrderKey"),
    "order_rows": _spec("order_rows", "OrderRowKey", key_parts=("OrderKey", "LineNumber")),
    "customer": _spec("customer", "CustomerKey", tracked=CUSTOMER_TRACKED),
    "product": _spec("product", "ProductKey"),
    "store": _spec("store", "StoreKey"),
    "date": _spec("date", "DateKey"),
    "currency_exchange": _spec(
        "currency_exchange",
        "exchange_key",
        key_parts=("Date", "FromCurrency", "ToCurrency"),
        tracked=("Exchange",),
    ),
}
