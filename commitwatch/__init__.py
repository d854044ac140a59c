"""commitwatch: audit manual payment adjustments against committed payment lines.

The library merges payment lines from three source systems into one committed
ledger, keeps the latest commit per student key and per member key, and reports
eligibility overrides and funding flags that were logged too late or match no
committed line.  Every step is a DataFrame transformation built from Spark's own
functions, so Catalyst plans, prunes and distributes the work.

Layout:

* ``sources``   -- reading the source tables, CSV reports, the allowlist file, JDBC.
* ``functions`` -- Column builders: keys, links, money, labels, lateness rules.
* ``operators`` -- generic DataFrame operators: top-1 per key, key exclusion,
  copy expansion, versioned publishing.
* ``plans``     -- the audit's queries and jobs, bound to its tables.
* ``streaming`` -- Structured Streaming versions of the audits.
"""

from commitwatch.config import AuditConfig, DEFAULT_CONFIG

__all__ = ["AuditConfig", "DEFAULT_CONFIG"]
