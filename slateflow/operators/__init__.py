"""DataFrame -> DataFrame operators of the ranking and learning jobs."""
