WITH ${merge_pairs}
SELECT job_ref, metric_timestamp, ${merged_values} FROM metric_pairs
