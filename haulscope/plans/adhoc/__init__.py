"""Run ad hoc SQL against the source tables."""
