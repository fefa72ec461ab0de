"""Compositions of the operators: the inputs of a run, the run's stages and the named reports."""
