"""Structured Streaming jobs that incrementally update a stored table.

Each job owns a `target` directory containing its `checkpoint`, its `result` table and any auxiliary tables.
Starting a job with the same target resumes from its checkpoint. Events can arrive days or weeks late and must
still be processed, so no job uses a watermark.
"""
