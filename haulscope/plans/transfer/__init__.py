"""Data transfer jobs: CSV loads, CSV exports and the copy to the serving database."""
