"""DataFrame transformations. Column roles are passed as arguments, so any flat schema works.

The modules share the following terminology:

- ``key``: the columns that uniquely identify a row.
- ``by``: the grouping columns. All groups are processed in a single pass.
- *part*: one such group of a synthetic table, usually the rows from one model or run.
- *side*: either the real or the synthetic table of a pair.
- *long form*: unpivoted to one row per cell, with the source column in ``column_name``.
- *missing*: null, plus NaN and infinity for numeric columns. An empty string is not missing.

Operators that need statistics up front, such as a value range or the size of a lookup table, run
those Spark jobs eagerly when called. The returned DataFrame is still evaluated lazily.
"""
