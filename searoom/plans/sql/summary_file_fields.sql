WITH lines AS (
    SELECT case_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT case_id, regexp_split_to_array(summary_text, '\r\n|\r|\n') AS parts FROM case_summaries)
), halves AS (
    SELECT *, '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$' AS padding, instr(line, ':') AS colon
    FROM lines
    WHERE colon > 0
)
SELECT case_id,
       regexp_replace(left(line, colon - 1), padding, '', 'g') AS field_name,
       arg_max(regexp_replace(substr(line, colon + 1), padding, '', 'g'), line_no) AS field_value
FROM halves
GROUP BY ALL
