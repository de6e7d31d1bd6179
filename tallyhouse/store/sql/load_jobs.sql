WITH ${merge_pairs}
SELECT job_ref, ${merged_values} FROM job_pairs
