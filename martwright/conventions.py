"""The firm's reporting conventions, shared by every mart."""

from datetime import date

# Period close date that jobs report on unless given another as-of date.
DEFAULT_AS_OF = date(2025, 6, 30)
LAST_FULL_YEAR = DEFAULT_AS_OF.year - 1

# Financial calendar bounds. Projects are reported only for months within this range.
CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2030, 12, 31)

# Standard working hours. Annual hours convert salaries to hourly rates; monthly hours are the utilization baseline.
HOURS_PER_YEAR = 2080
HOURS_PER_MONTH = 160

# Source system codes. Matching is exact, including case and whitespace.
FIXED_PRICE = "Fixed"
TIME_AND_MATERIAL = "Time and Material"
IN_PROGRESS = "In Progress"
COMPLETED = "Completed"
HIRE = "Hire"
PROMOTION = "Promotion"
RAISE = "Raise"
LAYOFF = "Layoff"

# Career events that set a consultant's title and salary.
SALARY_EVENTS = (HIRE, PROMOTION, RAISE)

# Employment statuses shown in the consultant dimensions.
ACTIVE = "Active"
TERMINATED = "Terminated"

# Title names from level 1 to level 6.
TITLES_BY_SENIORITY = (
    "Junior Consultant",
    "Consultant",
    "Senior Consultant",
    "Lead Consultant",
    "Project Manager",
    "Vice President",
)
