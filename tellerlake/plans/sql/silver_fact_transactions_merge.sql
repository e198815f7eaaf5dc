SELECT * FROM merged_fact
