"""Row-by-row reference implementations in plain Python, used as test oracles for the Spark jobs."""
