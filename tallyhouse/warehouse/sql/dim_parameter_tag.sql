SELECT DISTINCT tag_key, tag_value, concat(tag_key, '=', tag_value) AS tag_label FROM (${parameter_members})
