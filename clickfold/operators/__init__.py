"""DataFrame transformations used by the jobs and reports. None of them writes to a table."""
