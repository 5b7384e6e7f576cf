"""DuckDB SQL stating what the sync high-water marks return."""

SYNC_HIGH_WATER_MARKS_SQL = " UNION ALL ".join(
    [f"SELECT '{t}' AS table_name, source_database, max(c_date) AS high_water, "
     f"max(c_date) - INTERVAL 1 DAY AS reread_from FROM {t} GROUP BY source_database"
     for t in ("pos_lines", "pos_payments", "pos_cancels")]
    + ["SELECT 'item_master', NULL, max(m_date), max(m_date) - INTERVAL 1 DAY FROM item_master"]
)

CHECKS = {}
