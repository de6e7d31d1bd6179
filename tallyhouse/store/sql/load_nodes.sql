WITH ${merge_pairs}
SELECT node_code, ${merged_values} FROM node_pairs
