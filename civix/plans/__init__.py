"""Jobs a data team runs: each reads a folder of source tables and returns a DataFrame."""
