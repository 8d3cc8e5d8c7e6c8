"""Views for role-based column masking and row-level security. Stored data is never modified."""
