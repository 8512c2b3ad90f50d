"""DuckDB SQL equivalents of the ``accuracy`` jobs."""

from tillcast.plans.features_sql import AREA_FOLD_ROWS
from tillcast.plans.inputs_sql import SCORED_FORECASTS, SCORES

ACTUAL_VS_PREDICTED = f"""
SELECT postal_code, model_name, month_end, fold, actual, predicted, actual - predicted AS residual
FROM {SCORED_FORECASTS} QUALIFY fold = max(fold) OVER (PARTITION BY postal_code, model_name)
"""

FOLD_ERROR_METRICS = f"""
SELECT postal_code, model_name, fold, count(*) AS n_months, count(nullif(actual, 0)) AS n_nonzero, {SCORES}
FROM {SCORED_FORECASTS} GROUP BY ALL
"""

LAST_FOLD_METRICS_JSON = f"SELECT postal_code, model_name, fold, {SCORES} FROM ({ACTUAL_VS_PREDICTED}) GROUP BY ALL"

MEAN_FOLD_METRICS = f"""
SELECT postal_code, model_name, count(*) AS n_folds, avg(mae) AS mean_mae, avg(mape_pct) AS mean_mape_pct,
    avg(rmse) AS mean_rmse
FROM ({FOLD_ERROR_METRICS}) GROUP BY ALL
"""

BEST_MODEL_BY_AREA = f"""
WITH shared AS (
    SELECT *, count(DISTINCT model_name) OVER (PARTITION BY postal_code) AS n_models FROM {SCORED_FORECASTS}
    QUALIFY count(*) OVER (PARTITION BY postal_code, fold, month_end) = n_models),
errors AS (SELECT postal_code, n_models, model_name, count(*) AS n_shared, {SCORES} FROM shared GROUP BY ALL)
SELECT postal_code, n_models, n_shared, model_name AS best_model, mae AS best_mae,
    lead(model_name) OVER ranking AS second_model, lead(mae) OVER ranking AS second_mae
FROM errors WINDOW ranking AS (PARTITION BY postal_code ORDER BY round(mae, 6), model_name)
QUALIFY row_number() OVER ranking = 1
"""

ERROR_BY_HORIZON = f"""
SELECT model_name, date_diff('month', issued_at::DATE, month_end)::INT AS horizon, count(*) AS n,
    avg(actual - predicted) AS mean_error, {SCORES}
FROM {SCORED_FORECASTS} GROUP BY ALL
"""

COMPANY_ROLLUP_ERRORS = f"""
SELECT model_name, fold, month_end, count(*) AS n_areas, sum(exact_actual)::DOUBLE AS actual_total,
    sum(predicted) AS predicted_total, actual_total - predicted_total AS total_error,
    sum(abs(actual - predicted)) AS area_abs_error, 100 * abs(total_error / nullif(actual_total, 0)) AS error_pct
FROM {SCORED_FORECASTS} GROUP BY model_name, fold, month_end
"""

NAIVE_BASELINE_BACKTEST = f"""
SELECT postal_code, fold, rule_name, n_train, n_test, {SCORES}
FROM (UNPIVOT (
        SELECT postal_code, fold, n_train, n_test, role, sales AS actual, sales_lag_1 AS last_month,
            median(sales) FILTER (role = 'train') OVER (PARTITION BY postal_code, fold) AS train_median
        FROM {AREA_FOLD_ROWS})
    ON last_month, train_median INTO NAME rule_name VALUE predicted)
WHERE role = 'test' GROUP BY ALL
"""
