"""fieldops: field-service CRM analytics as Spark DataFrame and Structured Streaming jobs.

The package works on exports and logs of a field-service CRM (clients, work orders, quotes,
invoices, files, project chat, onboarding forms, access rules, sign-in links and the API
request log).  Every job is a plain function from DataFrames to DataFrames; the ``run_*``
functions in :mod:`fieldops.plans` additionally read the tables from a folder.

Subpackages:

* :mod:`fieldops.sources` -- declared table schemas, typed reads and writes.
* :mod:`fieldops.functions` -- column expressions shared by many jobs (roles, search
  patterns, ids, text formatting).
* :mod:`fieldops.operators` -- reusable relational operators (keyset paging, role
  closure, n-gram candidate search, versioned table writes).
* :mod:`fieldops.plans` -- the business jobs: rollups, directories, details, feeds, search,
  data quality, table changes, access audits and bulk ingest.
* :mod:`fieldops.streaming` -- Structured Streaming versions of the event jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
