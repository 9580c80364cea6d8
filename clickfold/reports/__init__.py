"""Read-only reports and audits over the counters and the raw clicks."""
