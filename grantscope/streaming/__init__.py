"""Structured Streaming jobs: the exports and documents read as streams as files arrive.

Every job keeps its progress and state in a checkpoint folder, so a stopped job resumes where it
left off.  Sinks are idempotent: appends go through Spark's file sink, whose log commits each
batch once, and stateful jobs write each micro-batch to its own ``batch_id=N`` folder with
overwrite, so a batch replayed after a failure replaces its own output instead of adding to it.
"""
