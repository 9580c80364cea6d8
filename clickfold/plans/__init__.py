"""End-to-end batch jobs. Each updates a statistics store and publishes its tables atomically."""
