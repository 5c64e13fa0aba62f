"""Table builders and reports: the warehouse's jobs, composed from operators."""
