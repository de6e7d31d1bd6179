WITH ${merge_pairs}
SELECT record_type, event_ref, ${merged_values} FROM ledger_pairs
