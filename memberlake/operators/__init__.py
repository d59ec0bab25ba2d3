"""DataFrame-to-DataFrame operators: cleansing, loads, reports, audits and quality checks."""
