"""reckon: turn messy periodic extracts into tables you can trust.

A PySpark library of DataFrame-in, DataFrame-out jobs that ingest drifting
spreadsheet extracts, normalise their cells, resolve names, aggregate and
reshape sales between long, wide and star-schema forms, profile duplicates,
grain and coverage, audit ticket-tax extracts and a duplicate detector's
outputs, and reconcile every result against its input.
"""

__version__ = "0.1.0"
