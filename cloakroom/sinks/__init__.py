"""Writers that publish each output atomically and never overwrite existing data."""
