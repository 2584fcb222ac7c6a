"""Whole jobs composed from the operators: the profiling run and the feature job."""
