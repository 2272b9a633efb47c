"""haulwise: fleet haulage and maintenance analytics on Spark.

The package turns raw weighing tickets and maintenance-order extracts into a
vehicle-by-month star schema, derives lag features from it and trains a
random forest that flags months with corrective maintenance.  Every step is a
DataFrame transformation, so the same code runs on a laptop session and on a
large cluster.

Layout:

* ``functions``  - column expressions that clean raw text cells.
* ``sources``    - table loading, workbook cells, publishing and export.
* ``operators``  - DataFrame -> DataFrame steps (conforming, aggregates, facts,
  de-duplication, reports).
* ``model``      - splits, class weights, forest training and evaluation.
* ``streaming``  - Structured Streaming jobs over landing tables.
* ``plans``      - named jobs that read a folder of tables and return results.
"""

__version__ = "0.1.0"
