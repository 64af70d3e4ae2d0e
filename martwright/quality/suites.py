"""Data quality check suites for the sources and the marts."""

from martwright.conventions import (
    ACTIVE,
    FIXED_PRICE,
    LAYOFF,
    SALARY_EVENTS,
    TERMINATED,
    TIME_AND_MATERIAL,
)
from martwright.quality.checks import (
    accepted_values,
    unique_combination,
    unique_not_null,
    not_null,
    refers_to,
    unique,
)

SOURCE_CHECKS = (
    *unique("time_log", "recordid"),
    *not_null("time_log", "consultantid", "deliverableid"),
    *refers_to("time_log", "consultantid", "consultant"),
    *refers_to("time_log", "deliverableid", "deliverable"),
    *unique("project_expense", "recordid"),
    *not_null("project_expense", "projectid", "category"),
    *refers_to("project_expense", "projectid", "project"),
    *refers_to("project_expense", "deliverableid", "deliverable"),
    *accepted_values("project_expense", "is_billable", 0, 1),
    *unique("payroll", "recordid"),
    *refers_to("payroll", "consultantid", "consultant"),
    *refers_to("title_history", "consultantid", "consultant"),
    *accepted_values("title_history", "event_type", *SALARY_EVENTS, LAYOFF),
    *refers_to("deliverable", "projectid", "project"),
    *accepted_values("project", "project_type", FIXED_PRICE, TIME_AND_MATERIAL),
)

FINANCIAL_CHECKS = (
    *unique_not_null("fin_dim_date", "date_key"),
    *unique_not_null("fin_dim_businessunit", "business_unit_key"),
    *unique_not_null("fin_dim_client", "client_key"),
    *unique_not_null("fin_dim_consultant", "consultant_key"),
    *unique_not_null("fin_dim_project", "project_key"),
    *unique_not_null("fin_dim_deliverable", "deliverable_key"),
    *unique_not_null("dim_consultant_title", "title_key"),
    *unique_not_null("dim_expense_category", "category_key"),
    *unique_not_null("fact_project_expense", "expense_key"),
    *unique_combination(
        "fact_labor_cost", "consultant_id", "deliverable_id", "month_key"
    ),
    *unique_combination("fact_project_financial_snapshot", "project_id", "month_key"),
    *refers_to("fin_dim_project", "client_key", "fin_dim_client"),
    *refers_to("fin_dim_project", "business_unit_key", "fin_dim_businessunit"),
    *refers_to("fin_dim_consultant", "business_unit_key", "fin_dim_businessunit"),
)

DELIVERY_CHECKS = (
    *unique_not_null("dim_project", "project_key", "project_id"),
    *unique_not_null("dim_deliverable", "deliverable_key", "deliverable_id"),
    *unique_not_null("dim_client", "client_key", "client_id"),
    *unique_not_null("dim_business_unit", "business_unit_key", "business_unit_id"),
    *unique_not_null("dim_date", "date_key", "month_start_date"),
    *unique_not_null("fact_project_delivery_snapshot", "project_delivery_snapshot_key"),
    *not_null(
        "fact_project_delivery_snapshot", "project_key", "deliverable_key", "date_key"
    ),
)

HR_CHECKS = (
    *unique_not_null("dim_consultant", "consultant_key", "consultant_id"),
    *not_null(
        "dim_consultant",
        "full_name",
        "business_unit_id",
        "hire_date",
        "employment_status",
    ),
    *refers_to("dim_consultant", "business_unit_id", "dim_business_unit"),
    *accepted_values("dim_consultant", "employment_status", ACTIVE, TERMINATED),
    *unique_not_null("dim_title", "title_key", "title_id"),
    *not_null("dim_title", "title_name", "level_rank"),
    *unique_not_null("fact_hr_monthly", "hr_monthly_key"),
    *not_null("fact_hr_monthly", "consultant_key", "date_key", "month_start_date"),
    *not_null(
        "fact_hr_monthly",
        "billable_hours",
        "utilization_rate",
        "headcount_flag",
        "is_promoted",
    ),
    *refers_to("fact_hr_monthly", "consultant_key", "dim_consultant"),
    *refers_to("fact_hr_monthly", "title_key", "dim_title"),
    *refers_to("fact_hr_monthly", "business_unit_key", "dim_business_unit"),
    *refers_to("fact_hr_monthly", "date_key", "dim_date"),
    *accepted_values("fact_hr_monthly", "headcount_flag", 0, 1),
    *accepted_values("fact_hr_monthly", "is_promoted", 0, 1),
)

# Financial star schema: the foreign keys of each fact table, and the dimension column each key references.
FINANCIAL_FACT_KEYS = {
    "fact_project_financial_snapshot": (
        "month_key",
        "project_key",
        "client_key",
        "business_unit_key",
    ),
    "fact_labor_cost": (
        "month_key",
        "consultant_key",
        "deliverable_key",
        "project_key",
        "title_key",
    ),
    "fact_project_expense": (
        "date_key",
        "project_key",
        "deliverable_key",
        "category_key",
    ),
}
FINANCIAL_KEY_TARGETS = {
    "month_key": ("fin_dim_date", "date_key"),
    "date_key": ("fin_dim_date", "date_key"),
    "project_key": ("fin_dim_project", "project_key"),
    "client_key": ("fin_dim_client", "client_key"),
    "business_unit_key": ("fin_dim_businessunit", "business_unit_key"),
    "consultant_key": ("fin_dim_consultant", "consultant_key"),
    "deliverable_key": ("fin_dim_deliverable", "deliverable_key"),
    "title_key": ("dim_consultant_title", "title_key"),
    "category_key": ("dim_expense_category", "category_key"),
}
