"""Anomaly detection, profit regression, forecasting and customer clustering."""
