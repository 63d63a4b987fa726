"""DataFrame-in, DataFrame-out analyses. None of them creates a session or collects rows."""
