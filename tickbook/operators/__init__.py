"""DataFrame operators. Each takes and returns DataFrames and composes through ``DataFrame.transform``."""
