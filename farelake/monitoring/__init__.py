"""Audit logging, audit reports and alerting."""
