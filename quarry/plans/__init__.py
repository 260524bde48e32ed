"""Analytics jobs, one module per subject area. Each job takes DataFrames or a table folder."""
