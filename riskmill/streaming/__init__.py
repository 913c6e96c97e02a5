"""Structured Streaming jobs that incrementally process new files in the landed tables.

Each call processes the data that has arrived since the last call with the same ``output_dir`` and
returns the table it maintains, so the jobs can be scheduled at any frequency.
"""
