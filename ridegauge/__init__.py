"""ridegauge: trip-record analytics on Spark.

Taxi and similar trip exports arrive as text in per-city CSV layouts. This
package turns them into one typed trip table and computes the usual fleet
reports over it (duration and distance distributions, demand by hour, month
and day, company volumes, means, day rankings and city-against-city
comparisons) as DataFrame transformations built from Spark's own
expressions, so Catalyst plans them and trip rows never pass through Python.

Sub-packages:

* ``functions``  column expressions: text parsing, brackets, labels.
* ``sources``    table readers, layouts, raw-line CSV decoding.
* ``operators``  metrics, rankings, shares, data quality, version merging.
* ``plans``      whole jobs: city reports, comparison report, ingest, writes.
* ``streaming``  incremental versions of the counts and of ingest.
"""

__version__ = "0.1.0"
