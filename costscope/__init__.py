"""costscope: cloud cost and utilization reports as Spark DataFrame jobs.

The package reads landed exports of a multi-cloud management platform
(accounts, clouds, inventory, Azure VM listings, AWS describe exports and raw
monitoring samples) and turns them into cost-optimization reports: unattached
volumes, old and orphaned snapshots, VM inventory, CPU and memory utilization,
Azure guest metrics, diagnostics-extension coverage, CloudWatch period
statistics and WorkSpaces usage.

Layout:
  sources/    declared schemas, table readers, CSV report writer
  functions/  small column expressions shared by the operators
  operators/  DataFrame -> DataFrame building blocks (versions, scope, joins,
              metric aggregations)
  plans/      the reports and analyses, composed from operators
  streaming/  Structured Streaming jobs over the sample feed
  jobs.py     one function per named job, taking (spark, folder)
"""

__all__ = ["session"]
