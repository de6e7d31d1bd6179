SELECT DISTINCT workload_nk, tag_key, tag_value, 1::decimal(8, 4) AS allocation_weight
FROM (${keyed_tasks}) JOIN (${parameter_members}) USING (parameters_json)
