"""epiwatch: public-health signals from social posts and air-quality readings, on Spark.

The library turns two message topics (posts and air-quality readings, each a
stream of JSON strings in a Kafka-style envelope) into a handful of tables:
running symptom-mention totals per location, a day-by-day history of those
totals, the post rate per second and the latest air quality per location.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so the same code runs in batch jobs over landed tables and inside
restartable Structured Streaming queries.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
