"""Throughput forecasting on Spark for network paths and other keyed time series."""
