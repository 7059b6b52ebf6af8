"""coordmill: Spark jobs that clean, scale, key and index coordinate text exports.

Survey arc exports arrive as text lines: banners, section markers, arc headers and
coordinate lines of two numbers.  The jobs in this package drop everything that is
not a coordinate pair, turn degrees into exact fixed-point micro-units, keep one
value per integer key, compute exact key-by-value products, index lines by byte
offset and publish tab-separated or labelled text.

Layout:

* ``coordmill.functions`` - Column expressions (tokenising, number parsing,
  exact scaling, canonical text, labels).  Pure JVM-side expressions, no UDFs.
* ``coordmill.sources`` - readers and writers: landing tables, text folders with
  byte offsets, tab-separated fields, atomic publishing.
* ``coordmill.operators`` - DataFrame -> DataFrame operators built from the
  functions (pair filter, parsing, scaling, first value per key, ranking, audits).
* ``coordmill.plans`` - the batch jobs (ETL, keying, signal, offsets, labels,
  incremental runs) that compose operators with sources and sinks.
* ``coordmill.streaming`` - Structured Streaming versions of the jobs.
* ``coordmill.queries`` - one function per named query taking
  ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
