WITH ${merge_pairs}
SELECT job_ref, output_path, checksum, result_created_at, validation_status_code, validation_reason,
       validation_created_at, cpu_cost, gpu_cost, total_cost,
       r.action AS result_action, v.action AS validation_action, c.action AS cost_action
FROM (SELECT job_ref FROM job_pairs)
LEFT JOIN (SELECT job_ref, ${merged_values} FROM result_pairs) r USING (job_ref)
LEFT JOIN (SELECT job_ref, ${merged_values} FROM validation_pairs) v USING (job_ref)
LEFT JOIN (SELECT job_ref, ${merged_values} FROM cost_pairs) c USING (job_ref)
