"""cohortlens: cohort retention, trend and quality analytics for support tickets on Spark.

The package profiles raw ticket exports, cleans them under two rule presets,
and builds retention matrices, monthly trends, resolution quality and dashboard
measures as DataFrame operations that Spark plans and runs at scale.
"""

__version__ = "0.1.0"
