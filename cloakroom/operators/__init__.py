"""DataFrame transformations. Operators do not publish output; jobs decide what to write and where."""
