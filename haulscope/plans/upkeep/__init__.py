"""Table maintenance jobs: corrections, repairs, derived columns and backfills of missing links."""
