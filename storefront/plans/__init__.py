"""The warehouse models (dimensions, facts, summaries, reports) and the jobs
that load them."""
