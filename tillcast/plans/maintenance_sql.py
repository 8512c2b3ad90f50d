"""DuckDB reference queries for the ``maintenance`` jobs, each computed as a full rebuild."""

from tillcast.plans.inputs_sql import (
    LATEST_FORECASTS,
    MERGED_LINES,
    dated_lines_sql,
    features,
    totals,
)

MERGE_LINE_CHANGES = f"SELECT * FROM {MERGED_LINES}"

REFRESH_FEATURES_AFTER_CHANGES = features("postal_code", MERGED_LINES)

RESTATED_MONTHS = f"""
SELECT postal_code, month_end, coalesce(b.n_lines, 0) AS lines_before, coalesce(a.n_lines, 0) AS lines_after,
    coalesce(b.sales, 0)::DOUBLE AS sales_before, coalesce(a.sales, 0)::DOUBLE AS sales_after,
    (coalesce(a.sales, 0) - coalesce(b.sales, 0))::DOUBLE AS sales_change
FROM {totals("postal_code", dated_lines_sql("(SELECT DISTINCT * FROM order_lines)"))} b
    FULL JOIN {totals("postal_code", dated_lines_sql(MERGED_LINES))} a USING (postal_code, month_end)
WHERE lines_before != lines_after OR sales_change != 0
"""

UPSERT_CURRENT_FORECASTS = f"""
SELECT postal_code, model_name, fold, month_end, forecast_id, if(isfinite(predicted), predicted, NULL) AS predicted,
    n_versions
FROM {LATEST_FORECASTS}
"""
