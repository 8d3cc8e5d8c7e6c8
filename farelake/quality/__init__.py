"""Data quality rules, scoring, quarantine and remediation."""
