-- A condition on the text doc. json_valid alone would let trailing commas, NaN and Infinity pass.
json_valid(doc) AND NOT regexp_matches(regexp_replace(doc, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
