"""Table-in, table-out operators over DataFrames."""
