WITH ${merge_pairs}
SELECT email, ${merged_values} FROM user_pairs
