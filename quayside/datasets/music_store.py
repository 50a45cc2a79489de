"""Data quality checks and derived tables for the music store database."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import first_match
from quayside.functions.text import trim_whitespace
from quayside.operators.changes import find_orphaned_foreign_keys
from quayside.operators.components import resolve_identities
from quayside.operators.hierarchy import rollup_hierarchy
from quayside.operators.lookup import lookup_join
from quayside.sources.database import Database, db_table_scan

PRIMARY_KEYS = {
    "customers": "customer_id",
    "employees": "employee_id",
    "invoice_items": "invoice_line_id",
    "invoices": "invoice_id",
    "tracks": "track_id",
}

# (table, column, referenced table). The database does not enforce these constraints.
FOREIGN_KEYS = [
    ("employees", "reports_to", "employees"),
    ("customers", "support_rep_id", "employees"),
    ("invoices", "customer_id", "customers"),
    ("invoice_items", "invoice_id", "invoices"),
    ("invoice_items", "track_id", "tracks"),
]

_MONEY_TYPE = "decimal(38,2)"
_MIN_PHONE_DIGITS = 7


def audit_foreign_keys(store: Database) -> DataFrame:
    """Return each orphaned foreign key value as ``missing_id``, with its row count."""
    tables = _scan_all(store)
    audits = [
        find_orphaned_foreign_keys(
            tables[table], fk_col, tables[parent], PRIMARY_KEYS[parent]
        ).select(
            F.lit(table).alias("table_name"), F.lit(fk_col).alias("column_name"), "*"
        )
        for table, fk_col, parent in FOREIGN_KEYS
    ]
    return reduce(DataFrame.union, audits)


def invoice_lines(store: Database) -> DataFrame:
    """Enrich each invoice line with its invoice, customer, support rep and track, if present.

    The smaller tables are joined first, so the lines go through only two joins. Rep, customer
    and track ids can all be skewed, so the lookups use a join that splits hot keys.
    """
    tables = _scan_all(store)
    reps = tables["employees"].selectExpr(
        "employee_id support_rep_id", "last_name rep_last_name"
    )
    base_customers = tables["customers"].selectExpr(
        "customer_id", "country customer_country", "support_rep_id"
    )
    customers = lookup_join(base_customers, reps, ["support_rep_id"], "customer_id")
    base_invoices = tables["invoices"].select(
        "invoice_id", "invoice_date", "customer_id"
    )
    invoices = lookup_join(base_invoices, customers, ["customer_id"], "invoice_id")
    items = tables["invoice_items"].select(
        "invoice_line_id", "invoice_id", "track_id", _line_amount().alias("line_amount")
    )
    lines = lookup_join(items, invoices, ["invoice_id"], "invoice_line_id")
    tracks = tables["tracks"].select("track_id", "track_name")
    return lookup_join(lines, tracks, ["track_id"], "invoice_line_id").select(
        "invoice_line_id",
        "invoice_id",
        "track_id",
        "line_amount",
        "invoice_date",
        "customer_id",
        "customer_country",
        "support_rep_id",
        "rep_last_name",
        "track_name",
    )


def reconcile_invoices(invoices: DataFrame, items: DataFrame) -> DataFrame:
    """Reconcile invoice totals against their line items and return the discrepancies.

    ``finding`` is one of ``no_lines``, ``no_total`` or ``differs``.
    """
    line_totals = items.groupBy("invoice_id").agg(
        F.count("*").alias("n_lines"), F.sum(_line_amount()).alias("line_total")
    )
    finding = first_match(
        [
            ("no_lines", F.col("n_lines") == 0),
            ("no_total", F.col("total").isNull()),
            ("differs", F.col("total") != F.col("line_total")),
        ]
    )
    return (
        invoices.join(line_totals, "invoice_id", "left")
        .select(
            "invoice_id",
            "total",
            _coalesce_zero("n_lines"),
            _coalesce_zero("line_total"),
        )
        .withColumn("finding", finding)
        .dropna(subset="finding")
    )


def group_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Group duplicate customer records that share an email address or phone number.

    Emails are trimmed and lowercased, and phone numbers are stripped to digits. To avoid matching
    on placeholders, an email must contain ``@`` and a phone number at least seven digits.
    """
    email = F.lower(trim_whitespace(F.col("email")))
    phone = F.regexp_replace("phone", "[^0-9]", "")
    identifiers = {
        "email": F.when(email.contains("@"), email),
        "phone": F.when(F.length(phone) >= _MIN_PHONE_DIGITS, phone),
    }
    return resolve_identities(customers, "customer_id", identifiers)


def compute_team_totals(
    employees: DataFrame, customers: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Return each employee's hierarchy position, team size, and team customer and invoice totals."""
    customer_totals = invoices.groupBy("customer_id").agg(F.sum("total").alias("total"))
    rep_totals = (
        customers.join(customer_totals, "customer_id", "left")
        .groupBy(F.col("support_rep_id").alias("employee_id"))
        .agg(
            F.count("*").alias("n_customers"),
            F.sum("total").cast(_MONEY_TYPE).alias("invoiced"),
        )
    )
    employee_totals = employees.join(rep_totals, "employee_id", "left").select(
        "employee_id",
        "reports_to",
        F.lit(1).cast("bigint").alias("team_size"),
        _coalesce_zero("n_customers"),
        _coalesce_zero("invoiced"),
    )
    measures = ["team_size", "n_customers", "invoiced"]
    return rollup_hierarchy(employee_totals, "employee_id", "reports_to", measures)


def _scan_all(store: Database) -> dict[str, DataFrame]:
    return {table: db_table_scan(store, table) for table in PRIMARY_KEYS}


def _line_amount() -> Column:
    return (F.col("unit_price") * F.col("quantity")).cast(_MONEY_TYPE)


def _coalesce_zero(name: str) -> Column:
    return F.coalesce(name, F.lit(0)).alias(name)
