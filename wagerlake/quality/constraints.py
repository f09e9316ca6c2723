"""Audits of the key, not-null and enum constraints declared in the source schema."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerlake.core.id_sets import count_excess_rows
from wagerlake.core.joins import union_all
from wagerlake.sources.schema import TABLES, TableSpec
from wagerlake.sources.sportsbook import Sportsbook


def _foreign_keys_to(parent: TableSpec) -> Iterator[tuple[str, str]]:
    for child in TABLES.values():
        for column, referenced_table in child.references.items():
            if referenced_table == parent.name:
                yield child.name, column


def _finding(table: str, kind: str, columns: str, violations_expr: str) -> Column:
    return F.expr(
        f"""struct('{table}' AS table_name, '{kind}' AS kind, '{columns}' AS column_names,
                   zeroifnull({violations_expr}) AS violations)"""
    )


def _unique_key_findings(
    book: Sportsbook, spec: TableSpec, columns: tuple[str, ...]
) -> DataFrame:
    key_columns = ",".join(columns)
    finding = _finding(
        spec.name, "unique", key_columns, f"count(*) - count(DISTINCT {key_columns})"
    )
    return book.table(spec.name).agg(F.array(finding).alias("findings"))


def _primary_key_findings(book: Sportsbook, spec: TableSpec) -> DataFrame:
    """Audit a primary key and all foreign keys referencing it with one shuffle and no join.

    Parent and child ids are unioned and counted together, so partial aggregation reduces a
    skewed key to one row per task.
    """
    key = spec.primary_key
    sources = [(spec.name, key), *_foreign_keys_to(spec)]
    if len(sources) == 1:
        finding = _finding(spec.name, "primary", key, "surplus")
        return count_excess_rows(book.table(spec.name), key).select(
            F.array(finding).alias("findings")
        )
    ids = union_all(
        book.table(table).selectExpr(f"{column} AS value", f"{index} AS origin")
        for index, (table, column) in enumerate(sources)
    )
    counts_by_id = ids.groupBy("value").agg(
        *(
            F.expr(f"count_if(origin = {index}) AS rows_{index}")
            for index in range(len(sources))
        )
    )
    excess_rows_expr = "sum(rows_0) - count_if(rows_0 > 0 AND value IS NOT NULL)"
    orphan_filter = "FILTER (WHERE rows_0 = 0 AND value IS NOT NULL)"
    findings = [_finding(spec.name, "primary", key, excess_rows_expr)] + [
        _finding(table, "foreign", column, f"sum(rows_{index}) {orphan_filter}")
        for index, (table, column) in enumerate(sources[1:], start=1)
    ]
    return counts_by_id.agg(F.array(*findings).alias("findings"))


def key_audit(book: Sportsbook) -> DataFrame:
    """Count violations of every declared key constraint.

    Primary and unique key violations are rows in excess of the distinct non-null key count.
    Foreign key violations are rows whose non-null value has no matching parent row.
    """
    audits = []
    for spec in TABLES.values():
        audits.append(_primary_key_findings(book, spec))
        audits.extend(
            _unique_key_findings(book, spec, columns) for columns in spec.unique
        )
    findings = union_all(audits).select(F.inline("findings"))
    return findings.withColumn("passed", F.col("violations") == 0)


def _column_findings(book: Sportsbook, spec: TableSpec) -> DataFrame:
    def build_finding(column: str) -> Column:
        if column in spec.allowed:
            enum_violations = F.count_if(~F.col(column).isin(*spec.allowed[column]))
        else:
            enum_violations = F.expr("bigint(NULL)")
        return F.struct(
            F.expr(f"'{spec.name}' AS table_name"),
            F.expr(f"'{column}' AS column_name"),
            F.expr(f"count(*) - count(`{column}`) AS null_rows"),
            enum_violations.alias("off_list_rows"),
            F.expr(f"{column not in spec.optional} AS required"),
        )

    return book.table(spec.name).agg(
        F.array(*map(build_finding, spec.columns)).alias("findings")
    )


def domain_audit(book: Sportsbook) -> DataFrame:
    """Count nulls and values outside the allowed set for each column, in one pass per table.

    ``off_list_rows`` is null for a column with no enum constraint. ``missing_required`` flags
    nulls in a required column.
    """
    return (
        union_all(_column_findings(book, spec) for spec in TABLES.values())
        .select(F.inline("findings"))
        .withColumn("missing_required", F.expr("required AND null_rows > 0"))
    )


def constraint_audit(book: Sportsbook) -> DataFrame:
    """Audit all declared constraints: ``key_audit`` plus ``not_null`` and ``enum`` rows."""
    column_findings = (
        domain_audit(book)
        .selectExpr(
            "table_name",
            "column_name AS column_names",
            "IF(required, null_rows, NULL) AS not_null",
            "off_list_rows AS enum",
        )
        .unpivot(
            ["table_name", "column_names"], ["not_null", "enum"], "kind", "violations"
        )
        .where("violations IS NOT NULL")
        .withColumn("passed", F.col("violations") == 0)
    )
    return key_audit(book).unionByName(column_findings)
