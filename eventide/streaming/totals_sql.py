"""Reference SQL for what the streaming totals leave behind, in DuckDB's dialect."""

from eventide.plans import orders_sql, pages_sql

user_spend_totals = orders_sql.user_spend_totals

site_traffic_live = pages_sql.site_traffic_live
