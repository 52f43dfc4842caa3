"""Data quality audits for issues that pass load validation or would go undetected in reports."""
