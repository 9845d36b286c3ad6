"""Statistical disclosure control of person-level tables on Apache Spark.

The package prepares questionnaire microdata (cleaning, scoring, joining),
measures re-identification and attribute-disclosure risk, masks and
anonymizes releases, and audits what a release lost.  Every operator is a
plain function from DataFrame to DataFrame built from native Spark
expressions, so Catalyst plans and distributes all of the row work.

Layout:

* ``discreet.functions``  -- column expressions (sums, bins, recodes, text, noise)
* ``discreet.sources``    -- readers and writers (tables, delimited files,
                             hierarchies, JSON data dictionaries, typed ingest)
* ``discreet.operators``  -- table operators (cleaning, joins, profiling,
                             risk measures, masking, generalization search)
* ``discreet.plans``      -- questionnaire scoring and the end-to-end jobs
* ``discreet.streaming``  -- incremental upsert and risk monitoring streams
"""

__version__ = "0.1.0"
