-- Select items over a pair: the values after the merge, and the action.
unnest(coalesce(new, old)),
CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'kept'
     WHEN new IS DISTINCT FROM old THEN 'updated' ELSE 'unchanged' END AS action
