"""kestrel: batch, streaming and machine-learning data jobs written as Spark DataFrame plans.

The package is layered:

* ``kestrel.sources``   readers and writers for the raw formats the jobs consume and produce
* ``kestrel.functions`` column expressions (tokenizers, log grammar, colour spaces, report lines)
* ``kestrel.operators`` DataFrame -> DataFrame operators for each domain
* ``kestrel.streaming`` Structured Streaming versions of the running aggregates
* ``kestrel.ml``        feature pipelines, classifiers, forecasters and their metrics
* ``kestrel.plans``     ready-made queries over a folder of tables, one function per query
"""

__version__ = "0.1.0"
