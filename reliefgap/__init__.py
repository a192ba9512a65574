"""reliefgap: Spark jobs that find where humanitarian need and funding diverge.

The package turns raw crisis-severity, funding, needs, plan, project,
population and geometry feeds into analytic tables: funding states and
oversight scores per crisis-month, plan coverage, country mismatch scores,
project efficiency and anomaly scores, and similarity search.

Layout:
    sources/    declared schemas, table loaders, sinks
    functions/  reusable column expressions (normalisation, formatting)
    operators/  DataFrame -> DataFrame building blocks
    plans/      end-to-end jobs, each a function of (spark, tables_dir)
    streaming/  incremental jobs (change-feed sync, monthly history append)
"""

__version__ = "0.1.0"
