"""Interval meter readings: the layered load, data quality checks, corrections, usage and models."""
