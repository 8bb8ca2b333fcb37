"""Entry points that run each job, model and audit against a snapshot.

Each public function takes a SparkSession and a snapshot folder and returns a DataFrame. Plans that load or modify data
write to a sandbox under the shared folder and never modify the snapshot. Load plans also read their input from the
snapshot, unless a real drop folder or lake is passed in for a dry run.
"""
