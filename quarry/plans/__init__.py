"""Named queries: each binds the operators to the tables of one folder and returns a DataFrame."""
