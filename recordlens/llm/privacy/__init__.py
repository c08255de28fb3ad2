"""Detection and redaction of personal data (PII) and secrets."""
