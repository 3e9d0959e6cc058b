"""medlake: a Spark warehouse for outpatient and emergency health-care activity.

The package turns operational records (appointments, visits, staff schedules,
emergency admissions and attentions) into a month-partitioned warehouse and
computes the business rules on top of them: visit classification, waiting
times, effective staff hours and emergency lengths of stay.  It also provides
idempotent period reloads, catalogue refreshes, integrity checks, reversible
pseudonyms and the appointment no-show model.

Layout:

- ``sources``   reading tables and writing period-partitioned tables
- ``functions`` column rules built from Spark SQL expressions
- ``operators`` reusable joins, groupings, filters and orderings
- ``plans``     the jobs, each a DataFrame-to-DataFrame function
- ``streaming`` the incremental (file-arrival) form of the period reload
- ``jobs``      ready-made jobs over a folder of Parquet tables
"""

__version__ = "0.1.0"
