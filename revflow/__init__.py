"""revflow: revenue-funnel analytics on Spark DataFrames.

Cleans raw CRM and marketing extracts, links lead identities, and builds the
lead, deal, funnel, cohort, attribution and KPI marts, with reconciliation,
freshness and data-quality checks.  See ``revflow.plans.jobs`` for one job
per output and ``revflow.plans.warehouse`` for the model graph.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
