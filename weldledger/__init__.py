"""Spark-native analytics for piping weld and radiography registers.

The library turns spreadsheet snapshots of weld-joint registers into cleaned
Spark tables and answers the questions a site team asks of them: how much
welding and radiography is done, which joints changed between snapshots, what
people searched for, and what to export.  Every function takes and returns
Spark DataFrames so that the work stays distributed.
"""

from weldledger.schema import KEY_COLUMNS, REGISTER_COLUMNS, TEXT_COLUMNS

__all__ = ["KEY_COLUMNS", "REGISTER_COLUMNS", "TEXT_COLUMNS"]
