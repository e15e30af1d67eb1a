"""What several jobs compute, written as plain SQL for DuckDB over the raw tables.

The raw tables are expected as views named ``raw_sales``, ``raw_customer`` and
so on.  Tests run these statements and compare their rows with the Spark
jobs.  They are written for clarity, not speed: the current version of a
history is derived from the raw loads directly, without any stored state.

Current version of a key after a series of loads: loads where the key is
quarantined (two different rows) change nothing, so they are skipped.  Among
the remaining loads, the key is either absent or has one row.  The open
version is the row of the first load of the final streak of loads that all
carry the key with the same tracked values; there is none when the key is
absent from the last of those loads.
"""

from __future__ import annotations

from strata.plans import retail

_RAW = retail.RAW_NAMES


def _key_sql(table: str) -> str:
    spec = retail.HISTORY_SPECS[table]
    if spec.key_parts:
        parts = " || '_' || ".join(f"CAST({p} AS VARCHAR)" for p in spec.key_parts)
        return f"sha1({parts})"
    return spec.key


def _loads_upto(table: str, drop_last: int) -> str:
    raw = _RAW[table]
    if drop_last == 0:
        return "TRUE"
    return (
        f"LoadDate < (SELECT min(LoadDate) FROM (SELECT DISTINCT LoadDate FROM {raw} "
        f"ORDER BY LoadDate DESC LIMIT {drop_last}))"
    )


def current_sql(table: str, drop_last: int = 0) -> str:
    """SELECT of the open versions of ``table`` after its loads.

    ``drop_last`` leaves out the newest loads (1: the history before the
    newest load was applied).  Columns: the history key, then the source
    columns.
    """
    spec = retail.HISTORY_SPECS[table]
    cols = list(spec.columns)
    tracked = list(spec.tracked or cols)
    raw = _RAW[table]
    col_list = ", ".join(cols)
    tr = ", ".join(tracked)
    upto = _loads_upto(table, drop_last)
    outer = f"_hk AS {spec.key}, {col_list}" if spec.key_parts else col_list
    return f"""
    SELECT {outer} FROM (
      WITH d AS (SELECT DISTINCT {col_list}, LoadDate FROM {raw} WHERE {upto}),
      k AS (SELECT {_key_sql(table)} AS _k, * FROM d),
      cnt AS (SELECT _k, LoadDate, count(*) AS _n FROM k WHERE _k IS NOT NULL GROUP BY _k, LoadDate),
      loads AS (SELECT DISTINCT LoadDate FROM {raw} WHERE {upto}),
      grid AS (SELECT c._k, l.LoadDate FROM (SELECT DISTINCT _k FROM cnt) c CROSS JOIN loads l),
      st AS (SELECT g._k, g.LoadDate, cnt._n FROM grid g
             LEFT JOIN cnt ON g._k = cnt._k AND g.LoadDate = cnt.LoadDate),
      eff AS (SELECT st._k AS _key, st.LoadDate AS _load, st._n, k.* FROM st
              LEFT JOIN k ON st._n = 1 AND k._k = st._k AND k.LoadDate = st.LoadDate
              WHERE st._n IS NULL OR st._n = 1),
      brk AS (SELECT *, CASE
                WHEN _n IS NULL THEN 1
                WHEN lag(_n) OVER w IS NULL THEN 1
                WHEN row({tr}) IS DISTINCT FROM lag(row({tr})) OVER w THEN 1
                ELSE 0 END AS _b
              FROM eff WINDOW w AS (PARTITION BY _key ORDER BY _load)),
      grp AS (SELECT *, sum(_b) OVER (PARTITION BY _key ORDER BY _load
                                      ROWS UNBOUNDED PRECEDING) AS _g FROM brk),
      last AS (SELECT _key, max(_load) AS _last, max(_g) AS _lg FROM grp GROUP BY _key),
      alive AS (SELECT l._key, l._lg FROM last l
                JOIN grp g ON g._key = l._key AND g._load = l._last WHERE g._n = 1),
      fin AS (SELECT g.*, row_number() OVER (PARTITION BY g._key ORDER BY g._load) AS _rn
              FROM grp g JOIN alive a ON g._key = a._key AND g._g = a._lg)
      SELECT _key AS _hk, {col_list} FROM fin WHERE _rn = 1
    )"""


def _round_sql(num: str, den: str, places: int) -> str:
    """``num / den`` (integral) rounded half away from zero, as DECIMAL(38, places)."""
    n = f"CAST({num} AS HUGEINT)"
    d = f"CAST({den} AS HUGEINT)"
    q = f"((2 * abs({n}) * {10**places} + abs({d})) // (2 * abs({d})))"
    signed = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END)"
    scale = f"CAST(1e-{places} AS DECIMAL(18,{places}))" if places else "1"
    return (
        f"CASE WHEN {d} IS NULL OR {n} IS NULL OR {d} = 0 THEN NULL "
        f"ELSE CAST(CAST({signed} AS DECIMAL(38,0)) * {scale} AS DECIMAL(38,{places})) END"
    )


def _money_ratio(num: str, den: str, factor: int, places: int) -> str:
    return _round_sql(f"({num}) * 10000 * {factor}", f"({den}) * 10000", places)


def _mart_lines(drop_last: int = 0) -> str:
    return f"""
    s AS ({current_sql('sales', drop_last)}),
    p AS ({current_sql('product', drop_last)}),
    st AS ({current_sql('store', drop_last)}),
    d AS ({current_sql('date', drop_last)}),
    lines AS (
      SELECT s.*, p.CategoryKey, p.CategoryName, p.Brand, p.ProductName,
             st.StoreCode, st.CountryName, st.State, d.Year, d.Month, d.MonthNumber
      FROM s JOIN p ON s.ProductKey = p.ProductKey
             JOIN st ON s.StoreKey = st.StoreKey
             JOIN d ON s.OrderDate = d.Date)"""


_SALES_PERFORMANCE_KEYS = (
    "Year, Month, MonthNumber, StoreKey, StoreCode, CountryName, "
    "CategoryKey, CategoryName, Brand, ProductName, CurrencyCode"
)


def _sales_performance(keys: str, drop_last: int = 0) -> str:
    return sales_performance_sql(_mart_lines(drop_last), keys)


def sales_performance_sql(lines: str, keys: str = _SALES_PERFORMANCE_KEYS) -> str:
    """The mart's measures over the last of the named queries ``lines``, which is called so."""
    return f"""
    WITH {lines},
    agg AS (
      SELECT {keys},
             count(DISTINCT OrderKey) AS TotalOrders,
             CAST(sum(Quantity) AS BIGINT) AS TotalQuantity,
             CAST(sum(NetPrice * Quantity) AS DECIMAL(38,4)) AS TotalRevenue,
             CAST(sum(UnitCost * Quantity) AS DECIMAL(38,4)) AS TotalCost,
             CAST(sum(NetPrice * Quantity - UnitCost * Quantity) AS DECIMAL(38,4)) AS TotalMargin
      FROM lines GROUP BY {keys})
    SELECT *, {_money_ratio('TotalMargin', 'TotalRevenue', 100, 2)} AS MarginRate FROM agg"""


#: Revenue, cost and margin by month, store, product name and currency.
SALES_PERFORMANCE_SQL = _sales_performance(_SALES_PERFORMANCE_KEYS)

#: The same mart on the versions valid after all but the newest load.
SALES_PERFORMANCE_BEFORE_NEWEST_SQL = _sales_performance(_SALES_PERFORMANCE_KEYS, 1)

#: Sales performance at month, store, category and currency grain.
SALES_BY_CATEGORY_SQL = _sales_performance(
    "Year, Month, MonthNumber, StoreKey, StoreCode, CountryName, CategoryKey, CategoryName, CurrencyCode"
)

_DELIVERY_KEYS = "Year, Month, MonthNumber, StoreKey, StoreCode, CountryName, State"


def _delivery_lines() -> str:
    return f"""
    s AS ({current_sql('sales')}),
    st AS ({current_sql('store')}),
    d AS ({current_sql('date')}),
    lines AS (
      SELECT s.OrderKey, st.StoreKey, st.StoreCode, st.CountryName, st.State,
             d.Year, d.Month, d.MonthNumber,
             date_diff('day', s.OrderDate, s.DeliveryDate) AS days
      FROM s JOIN st ON s.StoreKey = st.StoreKey JOIN d ON s.OrderDate = d.Date
      WHERE s.DeliveryDate IS NOT NULL)"""


#: Delivery time and lateness by order month and store, over lines.
DELIVERY_LOGISTICS_SQL = f"""
    WITH {_delivery_lines()},
    agg AS (
      SELECT {_DELIVERY_KEYS},
             count(DISTINCT OrderKey) AS TotalOrdersDelivered,
             sum(days) AS sd, count(days) AS nd,
             count(*) FILTER (WHERE days > 7) AS TotalDelayedOrders
      FROM lines GROUP BY {_DELIVERY_KEYS})
    SELECT {_DELIVERY_KEYS}, TotalOrdersDelivered,
           CAST({_round_sql('sd', 'nd', 1)} AS DECIMAL(10,1)) AS AverageDaysToDeliver,
           TotalDelayedOrders,
           {_round_sql('TotalDelayedOrders * 100', 'TotalOrdersDelivered', 2)} AS DelayRatePercentage
    FROM agg"""

#: Delivery per order, each order counted by its longest line delay.
DELIVERY_BY_ORDER_SQL = f"""
    WITH {_delivery_lines()},
    per_order AS (SELECT {_DELIVERY_KEYS}, OrderKey, max(days) AS days
                  FROM lines GROUP BY {_DELIVERY_KEYS}, OrderKey),
    agg AS (
      SELECT {_DELIVERY_KEYS},
             count(*) AS TotalOrdersDelivered,
             sum(days) AS sd, count(days) AS nd,
             count(*) FILTER (WHERE days > 7) AS TotalDelayedOrders
      FROM per_order GROUP BY {_DELIVERY_KEYS})
    SELECT {_DELIVERY_KEYS}, TotalOrdersDelivered,
           CAST({_round_sql('sd', 'nd', 1)} AS DECIMAL(10,1)) AS AverageDaysToDeliver,
           TotalDelayedOrders,
           {_round_sql('TotalDelayedOrders * 100', 'TotalOrdersDelivered', 2)} AS DelayRatePercentage
    FROM agg"""


def _customer_spend(drop_last: int = 0) -> str:
    return f"""
    s AS ({current_sql('sales', drop_last)}),
    c AS ({current_sql('customer', drop_last)}),
    spend AS (
      SELECT CustomerKey,
             CAST(sum(NetPrice * Quantity) AS DECIMAL(38,4)) AS TotalSpend,
             count(DISTINCT OrderKey) AS TotalOrders
      FROM s GROUP BY CustomerKey),
    ranked AS (
      SELECT *, {_round_sql('TotalSpend * 10000', 'TotalOrders * 10000', 2)} AS AverageOrderValue,
             rank() OVER (ORDER BY TotalSpend DESC NULLS LAST) AS SpendRank,
             percent_rank() OVER (ORDER BY TotalSpend DESC NULLS LAST) AS SpendPercentRank
      FROM spend)"""


def _segmentation(drop_last: int = 0) -> str:
    return f"""
    WITH {_customer_spend(drop_last)}
    SELECT r.CustomerKey, c.Gender, c.Age, c.Continent, c.Country, c.State,
           r.TotalSpend, r.TotalOrders, r.AverageOrderValue,
           CASE WHEN r.SpendPercentRank <= 0.10 THEN 'Top 10%' ELSE 'Standard' END AS CustomerSegment
    FROM ranked r JOIN c ON r.CustomerKey = c.CustomerKey"""


#: Spend, orders, basket and top-decile label per current customer.
CUSTOMER_SEGMENTATION_SQL = _segmentation()

#: Global spend rank of every customer key.
CUSTOMER_SPEND_RANK_SQL = f"""
    WITH {_customer_spend()}
    SELECT CustomerKey, TotalSpend, TotalOrders, SpendRank, SpendPercentRank FROM ranked"""

#: Profile of the two segments by gender, ten-year age band and geography.
SEGMENT_PROFILE_SQL = f"""
    WITH seg AS ({CUSTOMER_SEGMENTATION_SQL}),
    agg AS (
      SELECT CustomerSegment, Gender, CAST(floor(Age / 10) * 10 AS INTEGER) AS AgeBand,
             Continent, Country, count(*) AS Customers,
             CAST(sum(TotalSpend) AS DECIMAL(38,4)) AS TotalSpend,
             CAST(sum(TotalOrders) AS BIGINT) AS TotalOrders
      FROM seg GROUP BY ALL)
    SELECT *, {_round_sql('TotalSpend * 10000', 'TotalOrders * 10000', 2)} AS AverageOrderValue FROM agg"""

#: Customers whose segment changed between the last two loads.
SEGMENT_MOVEMENT_SQL = f"""
    WITH b AS ({_segmentation(1)}), a AS ({CUSTOMER_SEGMENTATION_SQL})
    SELECT coalesce(b.CustomerKey, a.CustomerKey) AS CustomerKey,
           b.CustomerSegment AS SegmentBefore, a.CustomerSegment AS SegmentAfter
    FROM b FULL OUTER JOIN a ON b.CustomerKey = a.CustomerKey
    WHERE b.CustomerSegment IS DISTINCT FROM a.CustomerSegment"""

#: Current lines delivered more than seven days after their order.
LATE_DELIVERY_LINES_SQL = f"""
    WITH s AS ({current_sql('sales')})
    SELECT SalesKey, OrderKey, LineNumber, StoreKey, OrderDate, DeliveryDate,
           CAST(date_diff('day', OrderDate, DeliveryDate) AS INTEGER) AS DaysToDeliver
    FROM s WHERE date_diff('day', OrderDate, DeliveryDate) > 7"""

#: Backlog of undelivered current lines per store.
UNDELIVERED_LINES_SQL = f"""
    WITH s AS ({current_sql('sales')})
    SELECT StoreKey, count(*) AS UndeliveredLines, count(DISTINCT OrderKey) AS UndeliveredOrders,
           min(OrderDate) AS OldestOrderDate
    FROM s WHERE DeliveryDate IS NULL GROUP BY StoreKey"""

#: Current customers without a current sales line.
INACTIVE_CUSTOMERS_SQL = f"""
    WITH s AS ({current_sql('sales')}), c AS ({current_sql('customer')})
    SELECT CustomerKey, Continent, Country, State FROM c
    WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.CustomerKey = c.CustomerKey)"""

#: Current sales lines without a current product, store, day or customer.
ORPHAN_SALES_LINES_SQL = f"""
    WITH s AS ({current_sql('sales')}), p AS ({current_sql('product')}),
    st AS ({current_sql('store')}), d AS ({current_sql('date')}), c AS ({current_sql('customer')}),
    f AS (
      SELECT SalesKey,
             NOT EXISTS (SELECT 1 FROM p WHERE p.ProductKey = s.ProductKey) AS missing_product,
             NOT EXISTS (SELECT 1 FROM st WHERE st.StoreKey = s.StoreKey) AS missing_store,
             NOT EXISTS (SELECT 1 FROM d WHERE d.Date = s.OrderDate) AS missing_date,
             NOT EXISTS (SELECT 1 FROM c WHERE c.CustomerKey = s.CustomerKey) AS missing_customer
      FROM s)
    SELECT * FROM f WHERE missing_product OR missing_store OR missing_date OR missing_customer"""

#: Non-USD current lines whose rate is missing from, or differs from, the rate table.
SALES_RATE_CHECK_SQL = f"""
    WITH s AS ({current_sql('sales')}), r AS ({current_sql('currency_exchange')}),
    j AS (
      SELECT s.SalesKey, s.OrderDate, s.CurrencyCode, s.ExchangeRate, r.Exchange AS TableRate
      FROM s LEFT JOIN r ON r.FromCurrency = 'USD' AND r.Date = s.OrderDate
                         AND r.ToCurrency = s.CurrencyCode
      WHERE s.CurrencyCode IS NULL OR s.CurrencyCode <> 'USD')
    SELECT *, CASE WHEN TableRate IS NULL THEN 'no_rate' ELSE 'differs' END AS status
    FROM j WHERE TableRate IS NULL OR ExchangeRate IS DISTINCT FROM TableRate"""

#: Days without a usable current rate inside each pair's span.
EXCHANGE_RATE_GAPS_SQL = f"""
    WITH r AS ({current_sql('currency_exchange')}),
    spans AS (SELECT FromCurrency, ToCurrency, min(Date) AS lo, max(Date) AS hi FROM r GROUP BY ALL),
    days AS (SELECT FromCurrency, ToCurrency, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS Date
             FROM spans)
    SELECT days.FromCurrency, days.ToCurrency, days.Date,
           CASE WHEN r.Date IS NULL THEN 'missing' ELSE 'null' END AS reason
    FROM days LEFT JOIN r ON r.FromCurrency = days.FromCurrency AND r.ToCurrency = days.ToCurrency
                         AND r.Date = days.Date
    WHERE r.Date IS NULL OR r.Exchange IS NULL"""

#: Sales lines first seen after the load that should have held them.
LATE_POSTED_LINES_SQL = """
    WITH loads AS (SELECT LoadDate, lag(LoadDate) OVER (ORDER BY LoadDate) AS prev
                   FROM (SELECT DISTINCT LoadDate FROM raw_sales)),
    firsts AS (SELECT OrderKey, LineNumber, min(LoadDate) AS first_load_date
               FROM raw_sales GROUP BY OrderKey, LineNumber),
    od AS (SELECT f.OrderKey, f.LineNumber, f.first_load_date, min(s.OrderDate) AS OrderDate
           FROM firsts f JOIN raw_sales s ON s.OrderKey = f.OrderKey AND s.LineNumber = f.LineNumber
                                         AND s.LoadDate = f.first_load_date
           GROUP BY ALL)
    SELECT od.OrderKey, od.LineNumber, od.OrderDate, od.first_load_date,
           CAST(date_diff('day', od.OrderDate, od.first_load_date) AS INTEGER) AS days_late
    FROM od JOIN loads ON loads.LoadDate = od.first_load_date
    WHERE loads.prev IS NOT NULL AND od.OrderDate < loads.prev"""

#: Sales lines present in one extract and absent from the next.
CANCELLED_LINES_SQL = """
    WITH loads AS (SELECT LoadDate, lead(LoadDate) OVER (ORDER BY LoadDate) AS nxt
                   FROM (SELECT DISTINCT LoadDate FROM raw_sales)),
    p AS (SELECT DISTINCT OrderKey, LineNumber, LoadDate FROM raw_sales)
    SELECT p.OrderKey, p.LineNumber, p.LoadDate AS last_seen, loads.nxt AS missing_from
    FROM p JOIN loads USING (LoadDate)
    WHERE loads.nxt IS NOT NULL AND NOT EXISTS (
      SELECT 1 FROM p q WHERE q.OrderKey = p.OrderKey AND q.LineNumber = p.LineNumber
                          AND q.LoadDate = loads.nxt)"""

#: Hashed line key of every distinct (order, line).
SALES_SURROGATE_KEYS_SQL = """
    SELECT DISTINCT OrderKey, LineNumber,
           sha1(CAST(OrderKey AS VARCHAR) || '_' || CAST(LineNumber AS VARCHAR)) AS SalesKey
    FROM raw_sales WHERE OrderKey IS NOT NULL AND LineNumber IS NOT NULL"""

_LINE_TUPLE = "LoadDate, OrderKey, LineNumber, ProductKey, Quantity, UnitPrice, NetPrice, UnitCost"

#: Line keys per load only in sales, only in order rows, differing or matched.
ORDERS_SALES_RECONCILIATION_SQL = f"""
    WITH s AS (SELECT DISTINCT {_LINE_TUPLE} FROM raw_sales),
    o AS (SELECT DISTINCT {_LINE_TUPLE} FROM raw_order_rows),
    t AS (SELECT {_LINE_TUPLE}, max(side = 1) AS in_s, max(side = 2) AS in_o FROM (
            SELECT *, 1 AS side FROM s UNION ALL SELECT *, 2 AS side FROM o) GROUP BY ALL),
    k AS (SELECT LoadDate, OrderKey, LineNumber, bool_or(in_s) AS hs, bool_or(in_o) AS ho,
                 bool_and(in_s AND in_o) AS same
          FROM t GROUP BY LoadDate, OrderKey, LineNumber)
    SELECT LoadDate AS load_date,
           count(*) FILTER (WHERE hs AND NOT ho) AS only_in_sales,
           count(*) FILTER (WHERE ho AND NOT hs) AS only_in_order_rows,
           count(*) FILTER (WHERE hs AND ho AND NOT same) AS differing,
           count(*) FILTER (WHERE same) AS matched
    FROM k GROUP BY LoadDate"""

def _header_values(raw: str) -> str:
    return " UNION ".join(
        f"SELECT LoadDate, OrderKey, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM {raw}"
        for c in ("CustomerKey", "StoreKey", "OrderDate", "CurrencyCode")
    )


#: Orders whose header disagrees with the header fields on their lines.
ORDER_HEADER_MISMATCHES_SQL = f"""
    WITH o AS ({_header_values('raw_orders')}),
    s AS ({_header_values('raw_sales')}),
    both_sides AS (SELECT DISTINCT LoadDate, OrderKey FROM o
                   INTERSECT SELECT DISTINCT LoadDate, OrderKey FROM s),
    diff AS ((SELECT * FROM o EXCEPT SELECT * FROM s) UNION (SELECT * FROM s EXCEPT SELECT * FROM o))
    SELECT DISTINCT diff.LoadDate AS load_date, diff.OrderKey, diff.column_name
    FROM diff JOIN both_sides USING (LoadDate, OrderKey)"""


def _newest(raw: str) -> str:
    return f"LoadDate = (SELECT max(LoadDate) FROM {raw})"


#: Newest sales rows breaking a not-null check, once per NULL checked column.
CHECK_NOT_NULL_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, * EXCLUDE (LoadDate) FROM raw_sales "
    f"WHERE {_newest('raw_sales')} AND {c} IS NULL"
    for c in ("OrderKey", "LineNumber", "Quantity")
)

_UNIQUE = [
    ("customer", "CustomerKey"),
    ("date", "Date"),
    ("orders", "OrderKey"),
    ("product", "ProductKey"),
    ("store", "StoreKey"),
]

#: Repeated values breaking the uniqueness checks in the newest extracts.
CHECK_UNIQUE_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, "
    f"count(*) AS occurrences FROM {_RAW[t]} WHERE {_newest(_RAW[t])} AND {c} IS NOT NULL "
    f"GROUP BY {c} HAVING count(*) > 1"
    for t, c in _UNIQUE
)

#: Customer gender values outside the accepted list in the newest extract.
CHECK_ACCEPTED_VALUES_SQL = f"""
    SELECT Gender AS value, count(*) AS occurrences FROM raw_customer
    WHERE {_newest('raw_customer')} AND Gender IS NOT NULL AND Gender NOT IN ('male', 'female')
    GROUP BY Gender"""

_NOT_NULL = [
    ("currency_exchange", "Exchange"),
    ("customer", "CustomerKey"),
    ("date", "Date"),
    ("order_rows", "OrderKey"),
    ("order_rows", "LineNumber"),
    ("order_rows", "Quantity"),
    ("orders", "OrderKey"),
    ("product", "ProductKey"),
    ("sales", "OrderKey"),
    ("sales", "LineNumber"),
    ("sales", "Quantity"),
    ("store", "StoreKey"),
]

#: The eighteen declared checks on the newest extracts.
SOURCE_QUALITY_CHECKS_SQL = "SELECT *, failures = 0 AS passed FROM (" + " UNION ALL ".join(
    [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'not_null' AS check_name, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS failures FROM {_RAW[t]} WHERE {_newest(_RAW[t])}"
        for t, c in _NOT_NULL
    ]
    + [
        f"SELECT '{t}', '{c}', 'unique', count(*) FROM (SELECT {c} FROM {_RAW[t]} "
        f"WHERE {_newest(_RAW[t])} AND {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)"
        for t, c in _UNIQUE
    ]
    + [
        "SELECT 'customer', 'Gender', 'accepted_values', count(DISTINCT Gender) FROM raw_customer "
        f"WHERE {_newest('raw_customer')} AND Gender IS NOT NULL AND Gender NOT IN ('male', 'female')"
    ]
) + ")"


def _per_table(select: str) -> str:
    return " UNION ALL ".join(select.format(t=t, raw=_RAW[t]) for t in retail.TABLES)


#: Rows per table in the newest extract, as copied to bronze.
INGEST_SOURCE_EXTRACTS_SQL = _per_table(
    "SELECT '{t}' AS table_name, max(LoadDate) AS load_date, count(*) AS rows FROM {raw} "
    "WHERE LoadDate = (SELECT max(LoadDate) FROM {raw})"
)

#: The bronze tables after registering the newest load.
REGISTER_BRONZE_TABLES_SQL = INGEST_SOURCE_EXTRACTS_SQL

#: Staging views over the newest bronze extracts.
STAGING_VIEWS_SQL = _per_table(
    "SELECT 'stg_{t}' AS view_name, count(*) AS rows FROM {raw} "
    "WHERE LoadDate = (SELECT max(LoadDate) FROM {raw})"
)

#: The base tables of the source schema.
DISCOVER_SOURCE_TABLES_SQL = " UNION ALL ".join(
    f"SELECT 'dbo' AS SchemaName, '{t}' AS TableName" for t in retail.TABLES
)

#: The newest sales extract, every row.
NEWEST_SALES_EXTRACT_SQL = (
    "SELECT * EXCLUDE (LoadDate) FROM raw_sales WHERE LoadDate = (SELECT max(LoadDate) FROM raw_sales)"
)

_KEY_NULL = {
    t: " OR ".join(f"{k} IS NULL" for k in retail.NATURAL_KEYS[t]) for t in retail.TABLES
}

#: Rows that cannot enter history per table and load.
EXTRACT_KEY_QUARANTINE_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, LoadDate AS load_date,
           CAST(sum(CASE WHEN {_KEY_NULL[t]} THEN rows_ ELSE 0 END) AS BIGINT) AS null_key_rows,
           CAST(sum(rows_ - distinct_) AS BIGINT) AS repeated_rows,
           count(*) FILTER (WHERE NOT ({_KEY_NULL[t]}) AND distinct_ > 1) AS conflicting_keys
        FROM (SELECT LoadDate, {', '.join(retail.NATURAL_KEYS[t])}, sum(n) AS rows_, count(*) AS distinct_
              FROM (SELECT *, count(*) AS n FROM {_RAW[t]} GROUP BY ALL)
              GROUP BY ALL)
        GROUP BY LoadDate"""
    for t in retail.TABLES
)

#: Customer dimension at noon of the load day before the newest.
HISTORY_AS_OF_SQL = f"SELECT * FROM ({current_sql('customer', 1)})"

#: Sales performance rebuilt for all three marts' sizes.
BUILD_ALL_MARTS_SQL = f"""
    SELECT 'sales_performance' AS mart_name, count(*) AS rows FROM ({SALES_PERFORMANCE_SQL})
    UNION ALL SELECT 'delivery_logistics', count(*) FROM ({DELIVERY_LOGISTICS_SQL})
    UNION ALL SELECT 'customer_segmentation', count(*) FROM ({CUSTOMER_SEGMENTATION_SQL})"""

#: Newest customer extract classified against the history before it.
EXTRACT_CHANGE_CLASSES_SQL = f"""
    WITH h AS ({current_sql('customer', 1)}),
    x AS (SELECT DISTINCT * EXCLUDE (LoadDate) FROM raw_customer
          WHERE {_newest('raw_customer')} AND CustomerKey IS NOT NULL),
    n AS (SELECT CustomerKey, count(*) AS c FROM x GROUP BY CustomerKey),
    keys AS (SELECT CustomerKey FROM h UNION SELECT CustomerKey FROM n)
    SELECT keys.CustomerKey, CASE
      WHEN n.c > 1 THEN 'quarantined'
      WHEN h.CustomerKey IS NULL THEN 'new'
      WHEN n.c IS NULL THEN 'deleted'
      WHEN row(h.StreetAddress, h.City, h.State, h.ZipCode, h.Occupation, h.Company)
           IS DISTINCT FROM row(x.StreetAddress, x.City, x.State, x.ZipCode, x.Occupation, x.Company)
        THEN 'changed'
      ELSE 'unchanged' END AS change_class
    FROM keys LEFT JOIN h ON h.CustomerKey = keys.CustomerKey
    LEFT JOIN n ON n.CustomerKey = keys.CustomerKey
    LEFT JOIN x ON x.CustomerKey = keys.CustomerKey AND n.c = 1"""


def load_before(raw: str, n: int) -> str:
    """The load date ``n`` loads before the newest."""
    return (
        f"(SELECT min(LoadDate) FROM (SELECT DISTINCT LoadDate FROM {raw} "
        f"ORDER BY LoadDate DESC LIMIT {n + 1}))"
    )


#: The sales performance mart as stored after each of the three daily loads.
INCREMENTAL_SALES_PERFORMANCE_SQL = " UNION ALL ".join(
    f"SELECT {load_before('raw_sales', k)} AS LoadDate, * "
    f"FROM ({_sales_performance(_SALES_PERFORMANCE_KEYS, k)})"
    for k in range(3)
)

#: Rows of every table and load date, as landed from arriving extracts.
STREAM_INGEST_EXTRACTS_SQL = _per_table(
    "SELECT '{t}' AS table_name, LoadDate AS load_date, count(*) AS rows FROM {raw} GROUP BY LoadDate"
)

#: Delivery delay and lateness by the weekday of the order.
DELIVERY_BY_WEEKDAY_SQL = f"""
    WITH s AS ({current_sql('sales')}), d AS ({current_sql('date')}),
    lines AS (SELECT s.OrderKey, d.DayofWeekNumber, d.DayofWeek, d.WorkingDay,
                     date_diff('day', s.OrderDate, s.DeliveryDate) AS days
              FROM s JOIN d ON s.OrderDate = d.Date WHERE s.DeliveryDate IS NOT NULL),
    agg AS (SELECT DayofWeekNumber, DayofWeek, WorkingDay, count(*) AS Lines,
                   count(DISTINCT OrderKey) AS Orders, sum(days) AS sd,
                   count(*) FILTER (WHERE days > 7) AS LateLines
            FROM lines GROUP BY ALL)
    SELECT DayofWeekNumber, DayofWeek, WorkingDay, Lines, Orders,
           CAST({_round_sql('sd', 'Lines', 1)} AS DECIMAL(10,1)) AS AverageDaysToDeliver,
           LateLines, {_round_sql('LateLines * 100', 'Lines', 2)} AS LateLinePercentage
    FROM agg"""

_UNTRACKED = [
    c for c in retail.columns("customer")
    if c not in retail.CUSTOMER_TRACKED and c != "CustomerKey"
]

#: Untracked customer attributes that the current version holds out of date.
STALE_CUSTOMER_ATTRIBUTES_SQL = f"""
    WITH c AS ({current_sql('customer')}),
    x AS (SELECT DISTINCT * EXCLUDE (LoadDate) FROM raw_customer
          WHERE {_newest('raw_customer')} AND CustomerKey IS NOT NULL),
    one AS (SELECT * FROM x WHERE CustomerKey IN
            (SELECT CustomerKey FROM x GROUP BY CustomerKey HAVING count(*) = 1))
    """ + " UNION ALL ".join(
    f"""SELECT c.CustomerKey, '{col}' AS column_name, CAST(c.{col} AS VARCHAR) AS stored_value,
           CAST(one.{col} AS VARCHAR) AS extract_value
    FROM c JOIN one ON c.CustomerKey = one.CustomerKey
    WHERE c.{col} IS DISTINCT FROM one.{col}"""
    for col in _UNTRACKED
)


def history_sql(table: str) -> str:
    """Every version of ``table``'s history after all its loads.

    Loads where a key is quarantined are skipped; among the remaining ones a
    version is a streak of consecutive loads carrying the key with the same
    tracked values.  It opens at the streak's first load, with that load's
    row, and closes at the next remaining load (where the key is absent or
    changed), or stays open.
    """
    spec = retail.HISTORY_SPECS[table]
    cols = list(spec.columns)
    tracked = ", ".join(spec.tracked or cols)
    raw = _RAW[table]
    col_list = ", ".join(cols)
    lead = f"s._key AS {spec.key}, " if spec.key_parts else ""
    fcols = ", ".join(f"f.{c}" for c in cols)
    return f"""
    WITH d AS (SELECT DISTINCT {col_list}, LoadDate FROM {raw}),
    k AS (SELECT {_key_sql(table)} AS _k, * FROM d),
    cnt AS (SELECT _k, LoadDate, count(*) AS _n FROM k WHERE _k IS NOT NULL GROUP BY _k, LoadDate),
    loads AS (SELECT DISTINCT LoadDate FROM {raw}),
    grid AS (SELECT c._k, l.LoadDate FROM (SELECT DISTINCT _k FROM cnt) c CROSS JOIN loads l),
    st AS (SELECT g._k, g.LoadDate, cnt._n FROM grid g
           LEFT JOIN cnt ON g._k = cnt._k AND g.LoadDate = cnt.LoadDate),
    eff AS (SELECT st._k AS _key, st.LoadDate AS _load, st._n, k.* EXCLUDE (_k, LoadDate) FROM st
            LEFT JOIN k ON st._n = 1 AND k._k = st._k AND k.LoadDate = st.LoadDate
            WHERE st._n IS NULL OR st._n = 1),
    brk AS (SELECT *, CASE
              WHEN _n IS NULL THEN 1
              WHEN lag(_n) OVER w IS NULL THEN 1
              WHEN row({tracked}) IS DISTINCT FROM lag(row({tracked})) OVER w THEN 1
              ELSE 0 END AS _b,
              lead(_load) OVER w AS _next
            FROM eff WINDOW w AS (PARTITION BY _key ORDER BY _load)),
    grp AS (SELECT *, sum(_b) OVER (PARTITION BY _key ORDER BY _load
                                    ROWS UNBOUNDED PRECEDING) AS _g FROM brk),
    streaks AS (SELECT _key, _g, min(_load) AS _from, arg_max_null(_next, _load) AS _to
                FROM grp WHERE _n = 1 GROUP BY _key, _g),
    firsts AS (SELECT g.* FROM grp g JOIN streaks s
               ON g._key = s._key AND g._g = s._g AND g._load = s._from)
    SELECT {lead}{fcols},
           CAST(s._from AS TIMESTAMP) AS valid_from,
           CAST(s._to AS TIMESTAMP) AS valid_to,
           CAST(s._from AS TIMESTAMP) AS updated_at,
           md5(CAST(s._key AS VARCHAR) || '|' || CAST(epoch_us(CAST(s._from AS TIMESTAMP)) AS VARCHAR))
             AS version_id
    FROM streaks s JOIN firsts f ON f._key = s._key AND f._g = s._g"""


#: Type 2 history of each source table after all its loads.
SNAPSHOT_SQL = {t: history_sql(t) for t in retail.TABLES}


def _run_counts(table: str) -> str:
    raw = _RAW[table]
    return f"""
    SELECT '{table}' AS table_name, l.LoadDate AS load_date,
           count(*) FILTER (WHERE h.valid_from = CAST(l.LoadDate AS TIMESTAMP)) AS opened,
           count(*) FILTER (WHERE h.valid_to = CAST(l.LoadDate AS TIMESTAMP)) AS closed,
           count(*) FILTER (WHERE h.valid_from <= CAST(l.LoadDate AS TIMESTAMP)
                            AND (h.valid_to IS NULL OR h.valid_to > CAST(l.LoadDate AS TIMESTAMP)))
             AS open_after,
           (SELECT count(*) FROM ({SNAPSHOT_SQL[table]})) AS versions_total
    FROM (SELECT DISTINCT LoadDate FROM {raw}) l, ({SNAPSHOT_SQL[table]}) h
    GROUP BY l.LoadDate"""


#: Versions opened and closed by each run, and open versions after it.
HISTORY_REPLAY_ALL_LOADS_SQL = " UNION ALL ".join(
    f"SELECT table_name, load_date, opened, closed, open_after FROM ({_run_counts(t)})"
    for t in retail.TABLES
)


def _quarantined_keys(table: str) -> str:
    raw = _RAW[table]
    return f"""(SELECT count(*) FROM (
        SELECT _k FROM (SELECT DISTINCT {_key_sql(table)} AS _k, * EXCLUDE (LoadDate) FROM {raw}
                        WHERE {_newest(raw)})
        GROUP BY _k HAVING _k IS NULL OR count(*) > 1))"""


#: What the newest run did to each history.
SNAPSHOT_ALL_TABLES_SQL = " UNION ALL ".join(
    f"""SELECT table_name, opened, closed, open_after - opened AS unchanged,
           {_quarantined_keys(t)} AS quarantined_keys,
           versions_total AS versions, open_after AS open_versions
    FROM ({_run_counts(t)}) WHERE load_date = (SELECT max(LoadDate) FROM {_RAW[t]})"""
    for t in retail.TABLES
)
