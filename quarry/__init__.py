"""quarry: analytics for a car-part shop, a travel booking site and a short-post feed, on Spark.

The package is organised by role:

- ``quarry.sources``    declared schemas and schema-checked table loading
- ``quarry.functions``  column expressions shared by the operators (ratios, outcomes, values)
- ``quarry.operators``  parameterised DataFrame operators that know no table names or paths
- ``quarry.plans``      named queries that bind the operators to the tables of one folder
- ``quarry.streaming``  Structured Streaming versions of the incremental reports

Operators take DataFrames and column names and return DataFrames. They never collect data rows to
the Spark driver (only scalars such as a node count or a convergence delta); the work stays in
Catalyst plans of joins, aggregates and windows.
"""

__version__ = "0.1.0"
