"""batchlens: batch text, relation, link-graph and matrix jobs as Spark DataFrame plans.

Sub-packages:

* ``sources``   -- parsers that turn raw delivered lines into typed DataFrames, and text sinks.
* ``functions`` -- column expressions (tokenizers, link rules, text layouts, join helpers).
* ``operators`` -- DataFrame-to-DataFrame operators (relational algebra, indexes, co-occurrence,
  wiki graph, PageRank, sparse matrix product, sketches).
* ``plans``     -- whole jobs that read a folder of tables, run operators and optionally write.
* ``streaming`` -- incremental and Structured Streaming jobs over delivered corpus lines.
"""

__version__ = "0.1.0"
