"""Warehouse models and analytic queries, each a lazy DataFrame plan over staged relations.

SQL constants (``*_SQL``) state what a plan returns, in DuckDB's dialect, over the raw
export tables registered as views named ``businesses``, ``reviews``, ``review_lines`` and
``business_lines``; the test suite compares each plan with its constant.
"""
