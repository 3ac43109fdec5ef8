"""armazem: a retail sales warehouse built as Spark DataFrame operators.

The package stages daily feeds of customers, products, sellers, suppliers and
sales; keeps type-2 history for four dimensions and a calendar; loads the sales
fact incrementally so reruns are safe; audits the warehouse; labels and
segments sales by exact quantiles; and writes monthly and regional reports.

Layout:

* ``model``       schemas, key declarations and the four entity specs
* ``session``     session settings and the shared scratch folder
* ``functions``   column expressions (digest, conformance patterns, calendar)
* ``sources``     table reading, CSV sinks and the snapshot store
* ``operators``   DataFrame -> DataFrame building blocks
* ``plans``       whole jobs: history loads, the daily load, named queries
* ``streaming``   the folder-fed sales load and the streaming revenue view
"""

__all__ = ["model", "session"]
