"""Lightweight predictive models for charts. Spark aggregates the data; only model parameters are collected to the driver."""
