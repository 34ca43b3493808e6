"""Forecast models: functions that predict the next value from a window of past values."""
