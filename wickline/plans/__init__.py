"""Predefined jobs and reports over a data directory.

Each takes `(spark, data_dir)` and returns a DataFrame. Jobs that write also accept a `work_dir` for
their tables and checkpoints. Reusing a `work_dir` resumes the job; omitting it starts a new run in
the cluster's shared directory.
"""

# Default benchmark product that the rest of the market is compared against.
LEADER = "ZORVA-USD"
