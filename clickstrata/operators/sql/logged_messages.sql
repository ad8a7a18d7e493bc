-- Every log message with what silver makes of it.
SELECT * FROM {{bronze_job}}, LATERAL {{parsed_payload}}
