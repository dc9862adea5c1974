"""Operators that prepare text for training language models.

Each module holds one operator as a function from DataFrame to DataFrame, and a
job of the form ``(spark, base_dir)`` that applies it to the stored tables.
"""
