"""starforge: a Spark-native sales warehouse.

Raw CRM and ERP extracts are loaded into typed bronze tables, cleaned into
silver tables, modelled into a gold star schema (two dimensions and a sales
fact) and checked by data-quality rules.  Every step is a DataFrame operator
built from Spark's own functions, so Catalyst plans it and the cluster runs it.
"""

AS_OF_DEFAULT = "2026-01-01 00:00:00"
