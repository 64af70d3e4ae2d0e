"""Data dictionary for the published tables and their columns."""

TABLE_DESCRIPTIONS = {
    "project_snapshot": "Every version of every project, as successive extracts showed it.",
    "fin_dim_businessunit": "The business units, under hashed keys.",
    "fin_dim_client": "The clients with their state and city, under hashed keys.",
    "fin_dim_consultant": "One version of a consultant for each hire, promotion or raise.",
    "fin_dim_date": "The days of the financial calendar.",
    "fin_dim_project": "One row for each version of a project, closed ones included.",
    "dim_consultant_title": "The titles with their seniority, under hashed keys.",
    "dim_expense_category": "The expense categories in use, each spelling on its own.",
    "fin_dim_deliverable": "The deliverables, linked to the current version of their project.",
    "fact_project_expense": "Every dated expense line with its dimension keys.",
    "fact_labor_cost": "Hours, cost and billing per consultant, deliverable and month.",
    "fact_project_financial_snapshot": "Revenue, cost, running totals and outlook per project and month end.",
    "dim_business_unit": "The business units, numbered by id.",
    "dim_client": "The clients, numbered by id.",
    "dim_project": "The projects in their present state, numbered by id. Dates are the exported text.",
    "dim_deliverable": "The deliverables in their present state, numbered by id. Dates are the exported text.",
    "dim_date": "The months in which hours or expenses were booked.",
    "fact_project_delivery_snapshot": "Effort, remaining hours and delay per deliverable and active month.",
    "dim_consultant": "The consultants with their employment dates and latest title and salary, numbered by id.",
    "dim_title": "The titles with the ranks of HR and finance, numbered by id.",
    "fact_hr_monthly": "Hours, pay and headcount per consultant and month, repeated for each further promotion in it.",
    "stg_businessunit": "The business units of the code list.",
    "stg_location": "The locations of the code list.",
    "stg_title": "The titles of the code list, with their seniority.",
    "stg_client": "The exported clients, typed, with their state and city.",
    "stg_consultant": "The exported consultants, typed.",
    "stg_consultanttitlehistory": "The exported career events, each with the day on which it ended.",
    "stg_project": "The exported projects, typed.",
    "stg_deliverable": "The exported deliverables, typed.",
    "stg_projectbillingrate": "What each project charges per hour for each title.",
    "stg_consultantdeliverable": "The time entries with a readable date, repeats and corrections included.",
    "stg_projectexpense": "The expense lines with a readable date, repeats included.",
    "stg_payroll": "The payments with a readable date, repeats included.",
}

# Column descriptions shared by all tables. A "*_date_key" column derives its description from the "*_date" entry.
_COLUMN_DESCRIPTIONS = {
    # IDs and keys
    "record_id": "The id of the row in the operational system.",
    "business_unit_id": "The business unit's id in the operational system.",
    "client_id": "The client's id in the operational system.",
    "consultant_id": "The consultant's id in the operational system.",
    "deliverable_id": "The deliverable's id in the operational system.",
    "expense_id": "The expense line's id in the operational system; a resent line repeats it.",
    "location_id": "The location's id in the operational system.",
    "project_id": "The project's id in the operational system.",
    "title_id": "The title's code, such as T1.",
    "business_unit_key": "The key of the business unit in this mart's unit dimension.",
    "category_key": "The key of the category in dim_expense_category.",
    "client_key": "The key of the client in this mart's client dimension.",
    "consultant_key": "The key of the consultant in this mart's consultant dimension; in finance, of one version.",
    "date_key": "The day as the number yyyyMMdd; for a month, its first day.",
    "deliverable_key": "The key of the deliverable in this mart's deliverable dimension.",
    "expense_key": "The MD5 hash of the expense id.",
    "hash_key": "The MD5 hash of the id, which is the member's key in the financial mart.",
    "hr_monthly_key": "The row's number, by consultant and month.",
    "month_key": "The month's last day as the number yyyyMMdd.",
    "project_delivery_snapshot_key": "The row's number, by project, deliverable and month.",
    "project_key": "The key of the project in this mart's project dimension; in finance, of one version.",
    "scd_id": "The MD5 hash of the project's id and the version's start.",
    "title_key": "The key of the title in this mart's title dimension.",
    # Audit and SCD metadata
    "created_at_ts": "When the row was created in the operational system.",
    "last_update_ts": "When the row was last keyed in or changed in the operational system.",
    "list_name": "The code list that the entry belongs to.",
    "valid_from": "When this version began.",
    "valid_to": "When this version ended: for projects the first moment after it, else its last day. Null if open.",
    "updated_at": "When the extract that opened this version was taken.",
    "is_current": "Whether this is the version or event in force.",
    # Calendar
    "full_date": "The day.",
    "calendar_year": "The day's year.",
    "calendar_quarter": "The day's quarter, from 1 to 4.",
    "calendar_month": "The day's month, from 1 to 12.",
    "month_name": "The month's English name.",
    "day_of_month": "The day's number in its month.",
    "day_of_week": "The weekday's English name.",
    "is_month_end": "Whether the day is the last of its month.",
    "is_quarter_end": "Whether the day is the last of its quarter.",
    "is_year_end": "Whether the day is the last of its year.",
    "is_weekend": "Whether the day is a Saturday or a Sunday.",
    "year_month": "The month as the number yyyyMM.",
    "month_start_date": "The month's first day.",
    "month_end_date": "The month's last day.",
    "year": "The month's year.",
    "quarter": "The month's quarter, from 1 to 4.",
    "month": "The month's number, from 1 to 12.",
    # Business units, clients and consultants
    "business_unit_name": "The business unit's name.",
    "client_name": "The client company's name.",
    "state": "The state of the location.",
    "city": "The city of the location.",
    "phone": "The client's phone number, as typed.",
    "phone_number": "The client's phone number, as typed.",
    "contact": "The consultant's phone number, as typed.",
    "email": "The email address, as typed.",
    "first_name": "The consultant's first name.",
    "last_name": "The consultant's last name.",
    "full_name": "The first and last name; null if either is missing.",
    # Employment and compensation
    "hire_year": "The year of hiring, as the consultant's own record gives it.",
    "hire_date": "The day of the first hire event.",
    "termination_date": "The day of a layoff: the first in finance, the last in HR.",
    "employment_status": "Active or Terminated.",
    "event_type": "The kind of career event, such as Hire, Promotion, Raise or Layoff.",
    "start_date": "The day on which the event took effect.",
    "end_date": "The day before the consultant's next event; null if there is none.",
    "title_name": "The title's name.",
    "title_level": "Seniority by the title's name, from 1 for the most junior.",
    "level_rank": "Seniority by the number in the title's code.",
    "current_title_id": "The title of the latest career event.",
    "current_title_key": "The key of this version's title in dim_consultant_title.",
    "current_title_name": "The name of this version's title.",
    "current_title_level": "The seniority of this version's title.",
    "salary": "The yearly salary that the event set.",
    "current_salary": "The yearly salary of this version.",
    "current_annual_salary": "The yearly salary of the latest career event.",
    "annual_salary": "The yearly salary on the month's first day.",
    "amount": "The amount paid.",
    "payment_date": "The day of the payment.",
    "payroll_amount": "All that was paid in the month.",
    "is_promoted": "1 if the consultant was promoted in the month, else 0.",
    "headcount_flag": "1 if the consultant was employed at the month's end, else 0.",
    # Projects and deliverables
    "project_name": "The project's name.",
    "project_type": "How the project is billed: Fixed, or Time and Material.",
    "project_status": "The project's status, such as Not Started, In Progress or Completed.",
    "deliverable_name": "The kind of work and its number.",
    "deliverable_status": "The deliverable's status, such as Not Started, In Progress or Completed.",
    "contract_value": "The agreed price of a fixed-price project.",
    "price": "What is invoiced for the deliverable on a fixed-price project.",
    "estimated_budget": "The project's planned cost.",
    "planned_hours": "The hours planned for the whole project or deliverable.",
    "planned_start_date": "The day on which work should begin.",
    "planned_end_date": "The day on which work should end.",
    "actual_start_date": "The day on which work began.",
    "actual_end_date": "The day on which work ended.",
    "due_date": "The day on which the deliverable is due.",
    "submission_date": "The day on which the deliverable was handed over.",
    "invoiced_date": "The day on which the deliverable was invoiced.",
    "progress_pct": "How far the work has got, from 0 to 100; in a monthly fact, as it is now.",
    "progress": "How far the deliverable has got now, from 0 to 100.",
    "project_progress": "How far the project has got, from 0 to 100.",
    "deliverable_progress": "How far the deliverable has got, from 0 to 100.",
    "forecast_hours_remaining": "The planned hours not booked by the month's end; 0 after an overrun.",
    "schedule_variance_days": "The days from the due date to the handover, or else to the month's end.",
    "is_delayed": "1 if the deliverable was handed over late or is unfinished and overdue, else 0.",
    # Hours
    "work_date": "The day on which the hours were worked.",
    "hours_worked": "The hours booked.",
    "actual_hours": "The hours booked in the month.",
    "billable_hours": "The billable hours reported to HR for the month.",
    "non_billable_hours": "The non-billable hours reported to HR for the month.",
    "total_hours_worked": "The billable and non-billable hours together.",
    "available_hours": "The standard working hours of a month.",
    "utilization_rate": "Billable hours as a share of the available hours.",
    # Financials
    "internal_cost_rate": "What an hour costs the firm, by the salary on the month's first work date.",
    "labor_cost_amount": "The hours times the internal cost rate.",
    "billing_rate": "What a time-and-material project charges per hour for the title.",
    "billing_amount": "The hours times the billing rate.",
    "expense_date": "The day of the expense.",
    "expense_amount": "The amount of the expense line.",
    "category_name": "The expense category, as typed.",
    "description": "What the expense was for, as typed.",
    "is_billable": "Whether the expense can be billed to the client.",
    "actual_expenses": "The deliverable's expenses in the month.",
    "billable_expenses": "The month's expenses that are flagged billable.",
    "non_billable_expenses": "The month's expenses that are flagged not billable.",
    "revenue_recognized": "The month's revenue: invoices at a fixed price, or else billed hours and expenses.",
    "cumulative_revenue": "The revenue of the reported months so far.",
    "labor_cost": "The month's hours, each at the salary in force on its day.",
    "expense_cost": "The month's expenses.",
    "total_cost": "The month's labor cost and expenses together.",
    "cumulative_cost": "The cost of the reported months so far.",
    "forecast_remaining_cost": "What is left of the budget; 0 after an overrun.",
    "expected_total_cost": "The cost so far and the remaining cost together.",
    "expected_profit": "The contract value, or else the revenue so far, less the expected total cost.",
    "profit_margin_pct": "The expected profit as a percentage of the contract value, or else of the revenue so far.",
}


def describe_column(name: str) -> str:
    """Return a column's description. Raise ``KeyError`` if it has none, so undocumented columns are never published."""
    if name.endswith("_date_key"):
        return f"{describe_column(name.removesuffix('_key')).removesuffix('.')}, as the number yyyyMMdd."
    return _COLUMN_DESCRIPTIONS[name]
