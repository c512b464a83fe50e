"""postlens: Spark jobs that collect, enrich and analyse short social-media posts.

The package is a set of ``DataFrame -> DataFrame`` functions.  The same
functions serve batch jobs, Spark SQL and Structured Streaming:

* ``sources``   fixed-schema readers and writers for the feed, the message
                topic and the enriched table (batch and streaming).
* ``functions`` column expressions: strict JSON tests, tokenisation, place
                names, timestamps.
* ``operators`` row-level and aggregate building blocks (admission, usable
                rows, topic labels, lexicon annotation, entities, sketches).
* ``plans``     the named analyses and jobs, each a function of
                ``(spark, folder)`` or of DataFrames.
* ``streaming`` checkpointed streaming jobs built from the same operators.
"""

__version__ = "0.1.0"
