"""Jobs that read, transform and write data. Each is idempotent and safe to restart after an interruption."""
