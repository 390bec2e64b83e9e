"""Replace PII and credentials with realistic synthetic values."""
