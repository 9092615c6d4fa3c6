"""ioclake: indicator-of-compromise extraction, enrichment and STIX export on Spark.

The package turns landed threat-intelligence feeds and landed reputation-service
responses into sightings, a lookup cache, enriched results, STIX 2.1 bundles and
session counters.  Every step is a ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst plans the whole job and nothing is collected
to the driver.

Sub-packages:

* ``sources``   -- declared-schema readers for the landed tables and feed selection.
* ``functions`` -- column expressions: indicator validation, typed JSON access, ids.
* ``operators`` -- routing, extraction, normalization, enrichment, export, profiles.
* ``plans``     -- end-to-end jobs over a folder of tables (one function per job).
* ``streaming`` -- Structured Streaming variants of the sightings, cache and enrichment jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
