"""Column audit job: write the findings and warn about nulls in required columns."""

import logging

from pyspark.sql import DataFrame

from wagerlake.quality.constraints import domain_audit
from wagerlake.sources.sportsbook import Sportsbook
from wagerlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def run_domain_audit(book: Sportsbook, warehouse: Warehouse) -> DataFrame:
    """Write and return ``domain_audit``, which has one row per declared column."""
    findings = warehouse.store("domain_audit", domain_audit(book))
    for row in findings.where("missing_required").collect():
        message = "%s.%s is required, but null in %d rows"
        log.warning(message, row.table_name, row.column_name, row.null_rows)
    return findings
