"""Runnable jobs over a folder of the shop's tables.

``shoptrail.plans.queries`` holds one function per report or audit, each
``(spark, tables_dir) -> DataFrame``. The load, catalog and maintenance jobs
live in ``load``, ``catalog`` and ``maintenance``.
"""
