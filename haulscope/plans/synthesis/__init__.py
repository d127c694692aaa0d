"""Seeded synthetic test data of any size, generated from real master tables."""
