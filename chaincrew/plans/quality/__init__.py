"""Data quality checks that show where loaded data violates the reports' assumptions."""
