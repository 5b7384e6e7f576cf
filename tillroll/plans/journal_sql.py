"""DuckDB SQL stating what the stock-master lookup returns, used as an independent check."""

from tillroll.plans.sales_sql import _t

STOCK_MASTER_CLEAN_SQL = f"""SELECT stock_code, row_no, dept, sales_category, description FROM (
  SELECT {_t('stock')} AS stock_code, row_no, upper({_t('dept')}) AS dept, upper({_t('ac_group')}) AS sales_category,
    {_t('descrip1')} AS description, row_number() OVER (PARTITION BY {_t('stock')} ORDER BY row_no) AS rn
  FROM stock_master WHERE {_t('stock')} <> '' AND upper({_t('stock')}) <> 'STOCK') WHERE rn = 1"""

CHECKS = {"stock_master_clean": STOCK_MASTER_CLEAN_SQL}
