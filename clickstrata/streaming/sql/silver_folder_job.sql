SELECT * FROM {{silver_job}}
