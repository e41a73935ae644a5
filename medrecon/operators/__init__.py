"""Table transforms: each takes and returns DataFrames and never triggers an action."""
