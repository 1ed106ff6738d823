"""Operators that prepare training text for language models.

Each module holds one operator and its ``(spark, data_dir)`` job. ``words`` and
``components`` are shared helpers. Nothing outside this package imports it.
"""
