"""beatline: Spark-native analytics over dated, geolocated incident records.

The package is a set of lazy DataFrame -> DataFrame functions:

* ``sources``   read the incident extracts and lookup tables with fixed schemas,
                parse raw CSV lines, and write cleaned tables;
* ``functions`` column expressions (date parsing, part of day, money and ZIP
                cleaning, great-circle distance, descent labels);
* ``operators`` reusable table operators (top-k per group, nearest-site search,
                grid regions, bursts, record merging);
* ``plans``     the analyses themselves, each a function of a table folder;
* ``streaming`` Structured Streaming forms of ingest and running counts.

Nothing here creates a SparkSession or collects unbounded data to the driver.
"""

__version__ = "0.1.0"
