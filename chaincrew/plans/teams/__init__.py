"""Additional team reports. Unlike the charts, these deduplicate plays before aggregating."""
