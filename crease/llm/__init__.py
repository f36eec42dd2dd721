"""Operators that prepare text corpora for language-model training.

Each module holds one operator: functions from DataFrames to DataFrames with
their own general interface, and a query function of (spark, data_dir) that
applies the operator to the ``documents`` or ``pages`` table.
"""
