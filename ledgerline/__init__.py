"""ledgerline: a sales warehouse built from composable Spark DataFrame operators.

Raw CRM and ERP extracts are loaded into typed bronze tables, cleansed into
silver tables, modelled into a gold star schema (two dimensions and a fact
with gap-free surrogate keys), and inspected by data-quality checks and
business reports.  Every operator is a DataFrame or Column transformation
built from Spark's own functions, so the same code runs in local mode and on
a cluster.
"""

from datetime import datetime

#: The "now" used by date rules and load stamps when a caller gives none.
DEFAULT_AS_OF = datetime(2026, 1, 1, 0, 0, 0)

__all__ = ["DEFAULT_AS_OF"]
