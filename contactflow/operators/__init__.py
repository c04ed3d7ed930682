"""DataFrame -> DataFrame operators that the jobs chain together."""
