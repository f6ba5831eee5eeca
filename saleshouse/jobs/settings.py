"""Run parameters of the shipped jobs.

The jobs are reproducible: instead of the wall clock they stamp and bound their output with these
values, chosen for the shipped data set (sales span 2024-01-01 to 2025-12-31; new deliveries land on
the following days). Every job takes them as keyword arguments, so a scheduler passes the real run time.
"""

# Run time stamped as loaded_at / inserted_at.
RUN_AT = "2026-01-01 00:00:00"
# Run date of the month-bounded fact: it keeps sales from the first day of this date's month onward.
FACT_AS_OF = "2025-12-15"
# Date from which customer recency is counted.
RECENCY_AS_OF = "2026-01-01"
# Stored silver high-water mark used by the incremental-batch job.
SILVER_SALES_MARK = "2025-06-30 00:00:00"
# Ingestion time that splits the feeds into an existing table and a new batch in the upsert jobs.
SALES_UPSERT_CUTOFF = "2025-06-30 00:00:00"
PRODUCTS_UPSERT_CUTOFF = "2025-01-01 00:00:00"
# Landing time up to which the first ingestion run drains, before it is stopped and restarted.
RESUME_AFTER = "2026-01-02 12:00:00"
# Last day of the sales that demand is forecast from.
FORECAST_AS_OF = "2025-12-31"
# First day whose sales recommendations do not know; those after it show how good they are.
RECOMMEND_UNTIL = "2025-10-01"
