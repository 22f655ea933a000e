"""Read-only reports and models over the stored tables, logs and deliveries."""
