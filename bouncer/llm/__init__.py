"""Preparing text for language-model training: operators over tables of documents and conversations.

Each module holds one operator that takes and returns DataFrames. Jobs that
read ``<folder>/<table>.parquet`` and apply an operator with its production
settings stand at the end of the operator's module.
"""

from bouncer.functions.python_udf import ship_package_by_value

# Executors run this package's functions without having it installed.
ship_package_by_value()
