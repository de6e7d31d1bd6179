WITH ${merge_pairs}
SELECT task_ref, ${merged_values} FROM task_pairs
