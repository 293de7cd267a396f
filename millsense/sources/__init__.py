"""Readers and writers: telemetry, scoring requests, saved models and reports."""
