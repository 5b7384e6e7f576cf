"""DuckDB SQL stating what supplier requirements and the order-week calendar return."""

from tillroll.plans.sales_sql import _t

SUPPLIER_REQUIREMENTS_SQL = f"""SELECT DISTINCT supplier, outlet_code FROM (
  SELECT {_t('supplier')} AS supplier, upper({_t('code')}) AS outlet_code FROM (
    SELECT supplier, unnest(regexp_split_to_array(required_outlets, '[,\\x{{FF0C}}\\r\\n]')) AS code
    FROM supplier_contacts WHERE upper({_t('role')}) = 'TO' AND required_outlets IS NOT NULL))
WHERE outlet_code <> ''"""

ORDER_WEEK_CALENDAR_SQL = """WITH d AS (SELECT DISTINCT CAST(received AS DATE) AS as_of FROM mail_messages
  WHERE received IS NOT NULL),
w AS (SELECT as_of, CAST(as_of - to_days(CAST(isodow(as_of) - 1 AS INTEGER)) AS DATE) AS mon FROM d)
SELECT as_of, mon AS this_week_start, CAST(mon + INTERVAL 6 DAY AS DATE) AS this_week_end,
  CAST(mon + INTERVAL 7 DAY AS DATE) AS next_week_start, CAST(mon + INTERVAL 13 DAY AS DATE) AS next_week_end,
  CAST(as_of - to_days(CAST(((isodow(as_of) - 1) - 4 - 1 + 14) % 7 + 1 AS INTEGER)) AS DATE) AS previous_friday,
  CAST((day(CAST(mon + INTERVAL 7 DAY AS DATE)) - 1) // 7 + 1 AS INTEGER) AS week_of_month
FROM w"""

CHECKS = {"supplier_requirements": SUPPLIER_REQUIREMENTS_SQL, "order_week_calendar": ORDER_WEEK_CALENDAR_SQL}
