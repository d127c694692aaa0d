"""Approximate queries with known error bounds, using mergeable sketches and seeded samples."""
