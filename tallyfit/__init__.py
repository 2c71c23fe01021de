"""Rate tables, binary classifiers and their exact evaluation on Apache Spark.

``functions``   column expressions
``sources``     CSV files, tables, saved models and the shared working directory
``operators``   generic DataFrame operators
``streaming``   restartable streaming jobs
``plans``       end-to-end jobs over the census tables, built from the above
"""

__version__ = "0.1.0"
