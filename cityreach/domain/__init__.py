"""Business logic shared across jobs, implemented as DataFrame transformations."""
