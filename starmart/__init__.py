"""starmart: a Spark-native warehouse for businesses and their customer reviews.

The package loads raw business and review exports into typed, partitioned tables, exposes
staging views, builds a business dimension, a review fact and a tiered rating leaderboard,
checks them with data-quality rules, applies delivered JSON line feeds (batch or streaming)
and exports the marts. Everything runs as Spark DataFrame and SQL plans.

Layout:

* ``functions``  - column expressions: lenient casts, timestamp parsing, rating rounding and tiers,
  strict JSON-object parsing of text lines.
* ``sources``    - reading exports and line feeds, the warehouse catalog and table sinks, exports.
* ``operators``  - reusable DataFrame operators: aggregates, quality checks, dedup, upsert/merge.
* ``plans``      - the warehouse models and analytic queries built from the operators.
* ``streaming``  - Structured Streaming jobs over the delivered line feeds.
* ``jobs``       - runnable jobs of ``(spark, data_dir)`` over a folder of exported tables.
"""

from starmart.session import build_session

__all__ = ["build_session"]
