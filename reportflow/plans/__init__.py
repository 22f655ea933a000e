"""End-to-end jobs that chain operators, write tables and maintain the audit trail."""
