"""brickyard: building-permit analytics on Apache Spark.

The package ingests vendor permit files, survey releases and county codes,
stores them as partitioned Parquet tables, derives versioned permit fields,
joins permits to the survey and trains, applies and compares text
classifiers for permit descriptions.  Every job is a DataFrame plan, so the
work is planned by Catalyst and spread over the cluster.

Layout:

* ``functions``  - ``Column -> Column`` helpers (field rules, name rules, text)
* ``sources``    - readers and writers (CSV files, stored tables, listings)
* ``operators``  - ``DataFrame -> DataFrame`` building blocks
* ``textmodels`` - TF-IDF and logistic-regression classifiers on Spark ML
* ``plans``      - end-to-end jobs of ``(spark, tables_dir)``
* ``streaming``  - Structured Streaming versions of the ingest jobs
"""

__version__ = "0.1.0"
