"""Read-only operational reports for a gate."""
