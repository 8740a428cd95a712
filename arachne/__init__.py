"""arachne: web-crawl analytics on Spark DataFrames.

The package walks a stored (or live) web breadth-first from seed URLs,
extracts visible text and links from HTML, flags pages that mention a
keyword, and reports per page, per depth and per crawl. A second family of
jobs turns a history of timed crawl runs into scaling reports: mean and
spread of run times, speedup and the Karp-Flatt serial fraction.

Every operator takes and returns DataFrames, so the frontier, the visited
set and all results stay distributed. The package never creates,
configures or stops a SparkSession.
"""

__version__ = "0.1.0"
