"""aerocast: hourly air-quality forecasting as Spark DataFrame jobs.

The package turns landed traffic, weather and air-quality documents into
aligned hourly series, rolls each request's Air Quality Index forward 97
hours, reuses forecasts that are still fresh, and produces banded reports.
Every operator is a ``DataFrame -> DataFrame`` function, so the same code
serves batch jobs (``aerocast.plans``) and Structured Streaming
(``aerocast.streaming``).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
