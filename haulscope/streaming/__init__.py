"""Structured Streaming jobs that incrementally update tables as rows arrive.

Each job processes the available rows and returns its output table. Rerunning with the same
``output_dir`` resumes from the checkpoint. With a trigger interval in ``every``, such as
``"5 minutes"``, the job keeps running. No job uses a watermark: late rows are never dropped, and
results do not depend on batch boundaries or arrival order. All state is stored in the tables, and
each batch reads and rewrites only the affected ID blocks.
"""
