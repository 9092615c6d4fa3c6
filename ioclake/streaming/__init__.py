"""Structured Streaming jobs: sightings, lookup cache and enrichment as feeds land.

Each job reads a landing folder with ``readStream`` (new files are new
micro-batches, in arrival order) and resumes from its checkpoint.

* Sightings and the cache are written with ``foreachBatch`` into a table
  partitioned by batch id.  A batch overwrites only its own partition, so a
  batch replayed after a failure or restart rewrites the same rows: no loss, no
  repeats.  The current table is the fold of its partitions, which is what each
  ``read_*`` function returns.
* Enrichment keeps what has arrived in such a table as well, and appends to its
  log only what a batch adds or changes.
"""
