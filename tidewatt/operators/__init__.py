"""Single curation steps, each a pure function from DataFrames to a DataFrame."""
