"""Structured Streaming jobs over landed feeds.

Every job reads its feed with ``readStream`` from a folder of landed files and
writes through ``foreachBatch`` into versioned tables, one version per
micro-batch id.  A replayed batch writes a new attempt of its own version,
which replaces what readers see, and the checkpoint below the shared folder
lets a stopped query restart where it left off.
"""
