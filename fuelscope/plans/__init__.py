"""The reports: load and rate studies, price series, comparisons and data quality."""
