"""Structured Streaming forms of the jobs.

Every job reads topic folders (or Kafka) with ``readStream``, keeps its state
in the checkpoint below its work folder, and runs with an available-now
trigger: it processes what has arrived in bounded micro-batches and stops.
Running it again resumes from the checkpoint, so a stop and restart neither
loses nor repeats records.
"""
