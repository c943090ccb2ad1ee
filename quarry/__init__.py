"""quarry: Spark jobs for the data that AI agent platforms read and produce.

The package is organised by layer:

* ``sources``   readers and writers (Parquet tables, CSV uploads, JSON Lines logs, exports)
* ``functions`` column-expression helpers that stay inside Spark's code generation
* ``operators`` DataFrame -> DataFrame building blocks, one module per data family
* ``plans``     complete jobs of ``(spark, root)`` that read the platform tables under
                ``root`` and return (and where asked, write) their result
* ``streaming`` Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
