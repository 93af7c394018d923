"""campusflow: student analytics and graduation reconciliation as Spark jobs.

The package turns the raw tables of a university back office (calls,
enrolments, scholarships, billing, campuses, engagement, graduate extracts,
the graduation registry and a paged remote table) into enrolment profiles,
campus scorecards, advisor portfolios and audited change sets.

Layout:

* ``sources``   declared schemas, table readers, the remote page log, JDBC
                and paged REST readers.
* ``sinks``     report, checkpoint and dated snapshot writers, and keyed
                append/update/delete against stored tables.
* ``functions`` column expressions: key casts, safe ratios, business rules.
* ``operators`` DataFrame -> DataFrame building blocks: filters, joins,
                windows, set operations and aggregates.
* ``plans``     the reports and change sets, each as a DataFrame builder and
                as a job taking ``(spark, source_dir)``.
* ``streaming`` call counts over a call stream and incremental merges.
"""

__version__ = "0.1.0"
