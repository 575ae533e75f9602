"""Greenhouse-gas actor and emissions database, as Spark DataFrame jobs.

The package turns published code lists into one hierarchy of actors
(planet, countries, territories, subdivisions, cities), validates submitted
fact deliveries before loading them with their provenance, and answers
analytical questions over emissions, targets and socio-economic indicators.

Layout:

* ``sources``   -- table scans and CSV import/export.
* ``functions`` -- column expressions (token normalisation, strict number parsing).
* ``operators`` -- reusable DataFrame operators (keep-first, hierarchy walks,
  violation rows, bounded broadcasts, global ordering).
* ``plans``     -- end-to-end jobs: harmonization, fact resolution, quality checks,
  batch loading and analyses.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
