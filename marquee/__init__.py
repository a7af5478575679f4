"""marquee: ratings analytics and tabular machine learning on Spark.

Every operator takes and returns DataFrames; column names are arguments and
the defaults reproduce the classic ratings/recommendation and MLlib lab
workflows. Sub-packages:

- ``sources``: table readers, delivered-file parsers and text sinks.
- ``functions``: reusable column expressions (keyed uniform, distances).
- ``operators``: the relational and learning operators.
- ``plans``: end-to-end jobs and named queries over a folder of tables.
- ``streaming``: Structured Streaming ingestion of landing files.
"""

__version__ = "0.1.0"
