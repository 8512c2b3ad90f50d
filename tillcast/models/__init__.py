"""Pooled and per-series forecasting models.

A pooled model is trained on all series at once. Its training set grows with the data, so training is distributed
across the cluster (``pooled``, ``early_stopping``). A per-series model is trained on a single series, whose size is
bounded by the number of months; Spark partitions the series and each task fits those in its partition
(``series_boosting``, ``arima``, ``sarimax``, ``trend``).
"""
