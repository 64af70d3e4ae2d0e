-- uses: dim_consultant, dim_title, dim_business_unit, dim_date, fact_hr_monthly
WITH results(table_name, rows_checked, failures_by_test) AS (
    SELECT 'dim_consultant', count(*), MAP {
        'consultant_key unique': len([n FOR n IN map_values(histogram(consultant_key)) IF n > 1]),
        'consultant_id unique': len([n FOR n IN map_values(histogram(consultant_id)) IF n > 1]),
        'consultant_key not_null': count(*) - count(consultant_key),
        'consultant_id not_null': count(*) - count(consultant_id),
        'full_name not_null': count(*) - count(full_name),
        'business_unit_id not_null': count(*) - count(business_unit_id),
        'hire_date not_null': count(*) - count(hire_date),
        'employment_status not_null': count(*) - count(employment_status),
        'business_unit_id relationships':
            count(business_unit_id) FILTER (business_unit_id NOT IN (SELECT business_unit_id FROM dim_business_unit)),
        'employment_status accepted_values': count(*) FILTER (employment_status NOT IN ('Active', 'Terminated'))
    } FROM dim_consultant
    UNION ALL
    SELECT 'dim_title', count(*), MAP {
        'title_key unique': len([n FOR n IN map_values(histogram(title_key)) IF n > 1]),
        'title_id unique': len([n FOR n IN map_values(histogram(title_id)) IF n > 1]),
        'title_key not_null': count(*) - count(title_key),
        'title_id not_null': count(*) - count(title_id),
        'title_name not_null': count(*) - count(title_name),
        'level_rank not_null': count(*) - count(level_rank)
    } FROM dim_title
    UNION ALL
    SELECT 'fact_hr_monthly', count(*), MAP {
        'hr_monthly_key unique': len([n FOR n IN map_values(histogram(hr_monthly_key)) IF n > 1]),
        'hr_monthly_key not_null': count(*) - count(hr_monthly_key),
        'consultant_key not_null': count(*) - count(consultant_key),
        'date_key not_null': count(*) - count(date_key),
        'month_start_date not_null': count(*) - count(month_start_date),
        'billable_hours not_null': count(*) - count(billable_hours),
        'utilization_rate not_null': count(*) - count(utilization_rate),
        'headcount_flag not_null': count(*) - count(headcount_flag),
        'is_promoted not_null': count(*) - count(is_promoted),
        'consultant_key relationships':
            count(consultant_key) FILTER (consultant_key NOT IN (SELECT consultant_key FROM dim_consultant)),
        'title_key relationships': count(title_key) FILTER (title_key NOT IN (SELECT title_key FROM dim_title)),
        'business_unit_key relationships':
            count(business_unit_key)
                FILTER (business_unit_key NOT IN (SELECT business_unit_key FROM dim_business_unit)),
        'date_key relationships': count(date_key) FILTER (date_key NOT IN (SELECT date_key FROM dim_date)),
        'headcount_flag accepted_values': count(*) FILTER (headcount_flag NOT IN (0, 1)),
        'is_promoted accepted_values': count(*) FILTER (is_promoted NOT IN (0, 1))
    } FROM fact_hr_monthly
)
SELECT table_name, split_part(key, ' ', 1) AS column_name, split_part(key, ' ', 2) AS test_name, rows_checked,
       coalesce(value, 0) AS failures, failures = 0 AS passed
FROM (SELECT table_name, rows_checked, unnest(map_entries(failures_by_test), recursive := true) FROM results)
