"""Structured Streaming jobs that incrementally update bars, features, forecasts and alerts."""
