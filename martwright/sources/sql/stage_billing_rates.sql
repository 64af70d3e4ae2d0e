SELECT projectid AS project_id, titleid AS title_id, rate AS billing_rate FROM billing_rate
