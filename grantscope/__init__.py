"""grantscope: Spark jobs that clean, audit and report on research-grant participation data.

The library turns two CSV-style exports (projects and participating organisations) and a
collection of per-project XML documents into typed, curated tables, and reports on how often a
chosen cohort of institutions takes part, coordinates and receives funding.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark's own expressions, so the same code runs on
a laptop and on a cluster.
"""

__version__ = "0.1.0"
