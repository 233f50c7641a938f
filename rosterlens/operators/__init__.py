"""Analytic operators: functions from DataFrame to DataFrame."""
