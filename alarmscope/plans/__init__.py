"""End-to-end jobs: each reads a folder of tables and returns a DataFrame.

* ``topic_jobs``   - jobs over the landed topic copy (``payloads``) and its side tables
* ``reading_jobs`` - producer-side jobs over ``readings``
* ``landed_jobs``  - ingestion of landed export lines
* ``reports``      - decode once, write many reports
* ``sql``          - DuckDB statements of the jobs plain SQL can state exactly
"""
