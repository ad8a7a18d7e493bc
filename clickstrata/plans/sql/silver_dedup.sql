SELECT * EXCLUDE (copy) FROM {{ranked_copies}} WHERE copy = 1
