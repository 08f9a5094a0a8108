"""patronage: customer-value analytics on Spark.

Builds a one-row-per-customer view of a store's customers from raw orders, order
lines, web and e-mail events and the contact master (recency/frequency/monetary
scores, lifetime-value tiers, churn risk, engagement signals, contact-data
quality) and answers a family of reports over the published profile table.

Layout:
  sources/    declared schemas, table readers, ingest/cleaning jobs, CSV staging
  functions/  column-level rules (validity checks, report filters, rounding, labels)
  operators/  reusable DataFrame operators (latest version per key, quantile
              cut-offs, shared-value counting, versioned snapshots)
  plans/      the jobs themselves: features, contact quality, churn model, reports
  streaming/  Structured Streaming jobs that keep features current
"""

__version__ = "0.1.0"
