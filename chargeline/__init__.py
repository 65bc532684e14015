"""chargeline: Spark jobs that turn positional vehicle-registration exports into typed,
validated tables and answer ranking, history and quality questions over them.

Sub-packages:

* ``sources``   -- declared schemas and readers for the landed export tables, layer writers,
                   and the external (JDBC or catalog) table sink.
* ``functions`` -- Column expressions: positional cells, lenient numeric casts, text folding,
                   location and postal-code parsing, display formatting.
* ``operators`` -- DataFrame-to-DataFrame building blocks: reshaping, quality rules,
                   ranking, history keeping and sketches.
* ``plans``     -- the vehicle jobs themselves, each a function of ``(spark, tables_dir)``.
* ``streaming`` -- Structured Streaming jobs over the export and correction feeds.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
