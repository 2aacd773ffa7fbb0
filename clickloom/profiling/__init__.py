"""Data profiling for impression tables: feature distributions and their relationship to clicks."""
