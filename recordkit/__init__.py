"""recordkit: batch and streaming jobs over landing tables of text lines, on Spark.

The library reads line-oriented records (whitespace-delimited, key/value,
fixed-width and literal-separator layouts), cleans and de-duplicates them, and
runs grouped statistics, joins, sorts, top-N reports, text indexes, graph
metrics and sketches over them with Spark's DataFrame API.
"""

__version__ = "0.1.0"
