"""cohortkit: consent-filtered, de-identified research releases of clinical-study data on Spark.

The package turns raw trial tables, consent forms, identifier links and genome sample
manifests into research releases. Every step is a DataFrame transformation, so the work is
planned by Catalyst and runs distributed; nothing is collected to the driver except small
metadata such as file headers and check summaries.

Sub-packages:

* ``functions`` - column expressions (eligibility, dates, identifier formats).
* ``sources`` - readers: declared-schema table loading, raw pipe files, lab CSV manifests,
  spreadsheet workbooks, database extracts.
* ``operators`` - reusable table operators (cohort selection, linkage, checks, profiles).
* ``plans`` - whole study jobs composed from operators (releases, manifests, audits).
* ``sinks`` - release writers and written-release verification.
* ``streaming`` - Structured Streaming jobs over the consent edit log.
"""

__version__ = "0.1.0"
