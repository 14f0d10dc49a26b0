"""placeflow: Spark jobs for ride-hailing place data.

The package turns raw order feeds, address-suggestion logs and line files into
the place data a recommender serves: each city's most used origins and
destinations, a deduplicated daily point-of-interest catalog, trip documents
with corrected coordinates, and key-value loads with an expiry.

Layout:

* ``functions`` -- column expressions (number parsing, coordinate conversion,
  place labels, exact text formatting, the suggestion-payload walk).
* ``sources`` -- readers for daily-partitioned tables and one-line-per-row
  text tables.
* ``operators`` -- DataFrame-to-DataFrame steps of the jobs.
* ``sinks`` -- dated snapshot folders and the key-value store writer.
* ``plans`` -- the end-to-end jobs and report queries, each a function of a
  session and a table folder.
* ``streaming`` -- the same jobs kept current from streams.
"""

__version__ = "0.1.0"
