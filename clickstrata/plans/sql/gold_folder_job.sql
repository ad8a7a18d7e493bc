SELECT * FROM {{gold_job}}
