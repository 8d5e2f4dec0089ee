"""Analytics jobs: each takes a session and the folder holding the landed
logs, and returns its result DataFrame. ``run_*`` functions also write the
results and side outputs."""
