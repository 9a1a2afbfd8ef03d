"""Per-dataset pipelines and reports.

Each module holds DataFrame-to-DataFrame transforms and jobs of ``(spark, folder)`` that read
the dataset's table from ``folder`` and run them: ``logs`` (web access logs), ``census``
(municipal register), ``apps`` (app store catalogue), ``matches`` (league results),
``episodes`` (TV ratings), ``zips`` (postal codes) and ``people`` (catalog and views).
"""
