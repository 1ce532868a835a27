"""Streaming jobs that incrementally update stored tables as files are added to the input tables.

Each job processes the available files, ``files_per_batch`` at a time, and returns its table. Rerunning with the same
``output_dir`` resumes from the checkpoint. With a trigger interval (``every="1 minute"``), it runs until stopped.
Late data is always accepted, so there are no watermarks. The ``sql`` folder defines each job's final result.
"""
