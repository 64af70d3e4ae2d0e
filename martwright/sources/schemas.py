"""Declared schemas of the raw exports. The source system writes all dates and timestamps as strings."""

_PROJECT_COLUMNS = (
    "created_at string, clientid bigint, unitid bigint, project_name string, project_type string, "
    "price decimal(15,2), estimated_budget decimal(15,2), planned_hours int, planned_start_date string, "
    "planned_end_date string, status string, actual_start_date string, actual_end_date string, "
    "progress decimal(5,2), last_update string"
)

SCHEMAS = {
    "code_list": "entryid bigint, list_name string, entry_code string, entry_name string, state_name string",
    "client": (
        "clientid bigint, client_name string, locationid bigint, phone_number string, email string, "
        "last_update string"
    ),
    "consultant": (
        "consultantid string, businessunitid bigint, first_name string, last_name string, email string, "
        "contact string, hire_year int, last_update string"
    ),
    "title_history": (
        "recordid bigint, consultantid string, titleid string, start_date string, event_type string, "
        "salary decimal(12,2), last_update string"
    ),
    "project": f"projectid string, {_PROJECT_COLUMNS}",
    "project_extract": f"projectid string, extracted_at timestamp_ntz, {_PROJECT_COLUMNS}",
    "deliverable": (
        "deliverableid string, projectid string, deliverable_name string, created_at string, price decimal(15,2), "
        "planned_start_date string, actual_start_date string, planned_hours decimal(12,2), due_date string, "
        "status string, progress decimal(5,2), submission_date string, invoiced_date string, last_update string"
    ),
    "billing_rate": "projectid string, titleid string, rate decimal(8,2)",
    "time_log": (
        "recordid bigint, consultantid string, deliverableid string, work_date string, hours_worked decimal(8,2), "
        "last_update string"
    ),
    "project_expense": (
        "recordid string, projectid string, deliverableid string, expense_date string, amount decimal(12,2), "
        "description string, category string, is_billable int"
    ),
    "payroll": "recordid bigint, consultantid string, amount decimal(12,2), payment_date string",
    "non_billable_hours": (
        "consultantid string, report_date string, yearmonth int, billable_hours decimal(8,2), "
        "table_nonbillablehours decimal(8,2)"
    ),
}

# Exports used only by individual reports. The marts don't depend on them, so a build doesn't require them.
SUPPLEMENTARY_SCHEMAS = {
    "deliverable_extract": (
        "deliverableid string, extracted_at timestamp_ntz, projectid string, deliverable_name string, "
        "price decimal(15,2), planned_start_date string, actual_start_date string, planned_hours decimal(12,2), "
        "due_date string, status string, progress decimal(5,2), submission_date string, invoiced_date string"
    ),
    "indirect_costs": (
        "recordid bigint, businessunitid bigint, yearmonth string, cost_type string, amount decimal(12,2)"
    ),
}
ALL_SCHEMAS = SCHEMAS | SUPPLEMENTARY_SCHEMAS

# Transactions can't be assigned to a month without these dates, so staging drops rows with a missing or invalid one.
REQUIRED_DATE_COLUMNS = {
    "time_log": "work_date",
    "project_expense": "expense_date",
    "payroll": "payment_date",
}
