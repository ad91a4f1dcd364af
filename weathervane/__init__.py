"""Weather-station analytics on Spark.

Raw keyed JSON records from three message-log topics (station changes,
temperature readings, weather alerts) are decoded once into typed tables with
bad records quarantined, then summarised into eleven standing reports: counts,
seeded minimum and maximum, and means per station, location and alert type,
plus four reports over alerts matched to readings of the same station within a
time band. Every job is a DataFrame plan built from Spark's own expressions, so
the same operators run over historical tables and under Structured Streaming.

Packages:

* ``functions``  - column expressions: JSON typing, temperature and date parsing,
  unit conversion and text rendering.
* ``sources``    - readers and writers for raw record logs, the station table and
  result tables.
* ``operators``  - decode and encode, filters, the band join, aggregates and the
  running (changelog) aggregates.
* ``plans``      - the named jobs: one function per report or table, taking a
  session and the folder that holds the input tables.
* ``streaming``  - the continuous forms: ingest, report state, the streaming
  band join and the results merge.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
