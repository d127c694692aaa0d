"""Data quality: defect rates, validation, schema audits and defect injection for testing."""
